SELECT DISTINCT host FROM {{tagged_items}}
