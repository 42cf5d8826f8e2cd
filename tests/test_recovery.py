"""Tests for writing recovery scripts to disk."""

from __future__ import annotations

import os

from metrikeep.jobs.recovery import write_recovery_scripts
from metrikeep.sources.database import Database
from tests.building import NOW, collect_sorted_rows

TAGGED_ITEM = {"applications": ["DR"]}


def test_script_contains_latest_text_per_item_and_is_overwritten_on_rerun(
    database, tmp_path
):
    tables = {
        "mon_hosts": [{}],
        "mon_items": [TAGGED_ITEM | {"name": "a"}, TAGGED_ITEM | {"name": "b"}],
    }
    samples = [{"clock": 2, "value_text": "y"}, {"clock": 1, "value_text": "x"}]
    output_dir = tmp_path / "all scripts 100%"
    script = output_dir / "2024/02/05/web/restore.sh"

    result = write_recovery_scripts(
        database(**tables, mon_samples=samples), str(output_dir), NOW
    )
    assert script.read_bytes() == b"#!/bin/bash\n\n# a\ny\n\n# b\n\n"
    assert collect_sorted_rows(result) == [("web", 2, script.read_text())]
    assert not os.access(script, os.X_OK)

    samples.append({"clock": 2, "value_text": "é\r\n"})
    write_recovery_scripts(
        database(**tables, mon_samples=samples), str(output_dir), NOW
    )
    assert script.read_bytes() == "#!/bin/bash\n\n# a\né\r\n\n\n# b\n\n".encode()
    assert list(script.parent.iterdir()) == [script]


def test_rerun_logs_stale_scripts(database, tmp_path, caplog):
    for item in (TAGGED_ITEM, {}):
        source = database(mon_hosts=[{"host": "retired"}], mon_items=[item])
        result = write_recovery_scripts(source, str(tmp_path / "out"), NOW)
    assert result.isEmpty() and "retired" in caplog.text


def test_manifest_lists_current_and_stale_scripts_after_reruns(
    spark, database, tmp_path
):
    hosts = [{"host": f"h{n}"} for n in range(8)]
    for n_tagged in (8, 2, 1):
        items = [TAGGED_ITEM | {"hostid": n + 1} for n in range(n_tagged)]
        write_recovery_scripts(
            database(mon_hosts=hosts, mon_items=items), str(tmp_path), NOW
        )
    manifest = Database(spark, tmp_path / "2024/02/05").read("_scripts")
    assert collect_sorted_rows(manifest) == [
        (f"h{n}", f"h{n}/restore.sh", n == 0) for n in range(8)
    ]


def test_host_names_map_to_unique_directories_within_output_dir(database, tmp_path):
    names = ["..", ".", "", "~", "../x", "a/b", "a%2Fb", "a b", "a+b", "_sections"]
    names += ["é" * 200, "é" * 201]
    source = database(
        mon_hosts=[{"host": name} for name in names],
        mon_items=[
            {"hostid": n, "applications": ["cfg"], "name": name}
            for n, name in enumerate(names, 1)
        ],
    )
    write_recovery_scripts(
        source, str(tmp_path / "out"), NOW, tag="cfg", zone="Pacific/Auckland"
    )
    scripts = list(tmp_path.rglob("restore.sh"))
    assert {script.parent.parent for script in scripts} == {tmp_path / "out/2024/02/06"}
    expected = [f"#!/bin/bash\n\n# {name}\n\n" for name in names]
    assert sorted(script.read_text() for script in scripts) == sorted(expected)
