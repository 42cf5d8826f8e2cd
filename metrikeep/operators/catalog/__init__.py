"""Generate metric definitions, discovery rules and templates from a parsed OID catalog."""
