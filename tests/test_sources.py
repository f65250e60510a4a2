import csv
import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tests.builders import make_agents_df, at, make_df, hit, rows, write_warehouse
from trafficsift import CatalogWarehouse, HitFields, Warehouse, classify
from trafficsift.session import configured
from trafficsift.sources import files
from trafficsift.sources.csv_files import AUDIT_LAYOUT, read_lines, write_csv
from trafficsift.sources.hits import HIT_COLUMNS, MissingFieldError, flatten_hits
from trafficsift.sources.scratch import (
    materialize,
    scratch_scope,
    get_checkpoint_folder,
)
from trafficsift.sources.versions import VersionedFolder
from trafficsift.sources.warehouse import normalize_dataset_names


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, write_warehouse(tmp_path, [hit(), hit(dataset="market")]))


def test_normalizes_and_deduplicates_dataset_names():
    assert normalize_dataset_names(["site_1", "  Site_2 ", "SITE_1"]) == [
        "site_1",
        "site_2",
    ]


@pytest.mark.parametrize("name", ["a; DROP TABLE b", "../shop", "", "sh*p", "é"])
def test_rejects_unsafe_dataset_names(name):
    with pytest.raises(ValueError, match="Dataset names"):
        normalize_dataset_names(["shop", name])


def test_scan_skips_missing_and_corrupt_datasets_with_reason(warehouse, tmp_path):
    # Simulate a corrupt table with a file that is not valid Parquet.
    (tmp_path / "broken_hits.parquet").write_text("not parquet")
    (tmp_path / "other_hits.parquet").write_bytes(
        (tmp_path / "bot_rules.parquet").read_bytes()
    )
    scan = warehouse.scan(["shop", "gone", "broken", "other", "market"])
    assert rows(scan.hits, "dataset") == [("market",), ("shop",)]
    assert list(scan.skipped) == ["gone", "broken", "other"]
    assert "hit_id" in scan.skipped["other"]


def test_scan_fails_when_no_dataset_is_readable(warehouse):
    with pytest.raises(LookupError, match="No dataset"):
        warehouse.scan(["gone"])


def test_tables_resolve_by_exact_name_then_by_unique_prefix(warehouse, tmp_path):
    assert warehouse.resolve("bot_reg") == "bot_registry"
    (tmp_path / "bot_registry_2024.parquet").touch()
    assert warehouse.resolve("bot_registry") == "bot_registry"
    for name in ("bot_reg", "nothing"):
        with pytest.raises(LookupError, match=name):
            warehouse.resolve(name)


def test_reads_tables_from_catalog(spark, warehouse):
    spark.sql("CREATE DATABASE IF NOT EXISTS clicks")
    warehouse.raw_hits("shop").write.saveAsTable("clicks.shop_hits")
    warehouse.registry().write.saveAsTable("clicks.bot_registry_v2")
    catalog = CatalogWarehouse(spark, "clicks")
    scan = catalog.scan(["shop", "gone"])
    assert (scan.hits.count(), list(scan.skipped)) == (1, ["gone"])
    assert catalog.registered_keys().count() == 0
    assert catalog.stream("shop_hits").isStreaming


def test_field_paths_are_configurable(spark):
    schema = "`seen at` timestamp, acme struct<Device: struct<ua: string>, id: bigint>"
    raw_df = make_df(spark, [(at(1), {"Device": {"ua": "curl/8"}, "id": 7})], schema)
    paths = {"ts": "seen at", "user_agent": "{ns}.device.ua", "visitor_id": "{ns}.id"}
    flat_df = flatten_hits(
        raw_df, "site", HitFields("acme", **dict.fromkeys(HIT_COLUMNS) | paths)
    )
    assert dict(flat_df.drop("dataset").dtypes) == HIT_COLUMNS
    assert rows(flat_df, *paths, "page_url", "cart_add") == [
        (at(1), "curl/8", "7", None, False)
    ]


def test_missing_field_error_includes_field_path(warehouse):
    with pytest.raises(MissingFieldError, match=r"ns\.device\.agent"):
        flatten_hits(
            warehouse.raw_hits("shop"),
            "shop",
            HitFields(user_agent="{ns}.device.agent"),
        )


def test_version_commit_is_atomic(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(RuntimeError), folder.commit(3) as staging:
        spark.range(2).write.parquet(staging.path)
        assert folder.versions() == []
        raise RuntimeError("stopped")
    assert list(tmp_path.iterdir()) == []
    assert folder.read_all("id bigint").count() == 0

    folder.write(spark.range(1), 9)
    folder.write(spark.range(5), 9)
    folder.write(spark.range(1, 3))
    assert folder.versions() == [9, 10]
    assert rows(folder.read_all()) == [(0,), (1,), (2,)]
    assert rows(folder.read_latest()) == [(1,), (2,)]


def test_uncommitted_version_is_ignored_and_quarantined(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    spark.range(5).write.parquet(folder.path_of(0))
    assert folder.versions() == [] and 0 not in folder
    assert rows(folder.write(spark.range(1))) == rows(folder.read_all()) == [(0,)]
    assert len(list(tmp_path.glob("_unfinished-0-*/_SUCCESS"))) == 1


def test_scan_propagates_errors_unrelated_to_datasets(warehouse):
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        warehouse.scan().attempt(
            lambda scan: scan.hits.selectExpr("hit_id / 0").collect()
        )


def test_drop_superseded_only_removes_versions_from_same_run(spark, tmp_path):
    VersionedFolder(spark, str(tmp_path)).write(spark.range(1))
    folder = VersionedFolder(spark, str(tmp_path))
    folder.write(spark.range(1))
    folder.write(spark.range(1))
    folder.drop_superseded()
    assert folder.versions() == [0, 2]


def test_write_csv_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path))
    assert files.list_names(spark, str(tmp_path)) == ["keep.txt"]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        file_path = Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)
        assert file_path.exists() and file_path.is_relative_to(
            urlparse(get_checkpoint_folder(spark)).path
        )
    assert not file_path.exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rng = random.Random(2)
    chars = [
        " ",
        "\t",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "#",
        "é",
        "星",
        "\u00a0",
        "\ufeff",
        "\0",
        "a",
    ]
    agents = {"".join(rng.choices(chars, k=rng.randint(1, 5))) for _ in range(2000)}
    audit_df = classify(
        make_agents_df(spark, [*agents, "null", "NA", "curl/" + "8" * 30_000])
    )
    AUDIT_LAYOUT.write(audit_df, str(tmp_path / "audit"))
    assert rows(AUDIT_LAYOUT.read(spark, str(tmp_path / "audit"))) == rows(audit_df)

    stdlib_rows = []
    for part_file in (tmp_path / "audit").glob("*.csv"):
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            stdlib_rows += [
                (record["User_agent"],) for record in csv.DictReader(csv_file)
            ]
    assert sorted(stdlib_rows) == rows(audit_df, "user_agent")


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines_by_file = {"a.csv": [f"a{n}\r" for n in range(500)], "b.csv": ["b", "", "b"]}
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        actual = rows(
            read_lines(spark, str(tmp_path)), "line_id", "line_no", "line_text"
        )
    numbered_lines = [
        pair for lines in lines_by_file.values() for pair in enumerate(lines, 1)
    ]
    assert actual == [
        (line_id, *pair) for line_id, pair in enumerate(numbered_lines, 1)
    ]
