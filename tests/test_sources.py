import itertools
import random
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from tablewash.errors import DataQualityError, SchemaError
from tablewash.jobs import exchange
from tablewash.operators.verify import (
    WriteVerifier,
    require_no_violations,
    require_consistent_ids,
)
from tablewash.sources.csv_lines import parse_csv_lines
from tablewash.sources.delivery import Delivery, scan_table
from tablewash.sources.files import Folder
from tablewash.sources.output import OutputFolder, register_view
from tablewash.sources.schemas import CLEAN_TABLES, INVENTORY, RAW_TABLES
from tablewash.sources.scratch import materialize, get_checkpoint_dir
from tests.support import (
    assert_matches_sql,
    assert_rows,
    assert_same_table,
    rows,
    read_parquet_rows,
)


def test_csv_round_trip_is_lossless(spark, frame, output_dir):
    # Generate strings from characters that CSV readers and writers often treat specially.
    rng, special_chars = random.Random(5), "\"\\, \n\r\t\0#'Nł\N{BYTE ORDER MARK}😀"

    def make_random_text():
        return (
            "".join(rng.choices(special_chars, k=rng.randrange(5)))
            if rng.random() > 0.1
            else None
        )

    records = [
        (make_random_text(), date(1, 2, 3), Decimal("-0.50"), make_random_text())
        for _ in range(3000)
    ] + [(None,) * 4] * 2
    df = frame("first string, day date, amount decimal(12,2), last string", records)
    assert_rows(OutputFolder(spark, output_dir, "csv").publish("table", df), records)


def test_csv_resolves_columns_by_name_and_preserves_undeclared_columns(spark, tmp_path):
    path = tmp_path / "stock.csv"
    path.write_bytes(
        b'warehouse_location,note,product_id,stock_quantity\r\n A ,"",7,\r\n'
    )
    assert rows(scan_table(spark, str(path), INVENTORY, "csv")) == [
        (" A ", "", 7, None)
    ]


def test_csv_is_splittable_when_multiline_is_disabled(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "8k"})
    locations = ["", '""', " A ", '"a,""b"""', "#ł\\"]
    lines = [
        ",".join(INVENTORY.names),
        *(f"{i},,{locations[i % 5]}" for i in range(5000)),
        ",,",
    ]
    (tmp_path / "raw_inventory.csv").write_text("\r\n".join(lines), encoding="utf-8")

    multiline_df, split_df = (
        Delivery(spark, str(tmp_path), "csv", line_breaks=flag)["raw_inventory"]
        for flag in (True, False)
    )

    assert (multiline_df.rdd.getNumPartitions(), multiline_df.count()) == (1, 5001)
    assert split_df.rdd.getNumPartitions() > 4
    assert_rows(split_df, rows(multiline_df))


def test_csv_read_fails_on_type_mismatch(spark, tmp_path):
    path = tmp_path / "stock.csv"
    path.write_text("product_id,stock_quantity,warehouse_location\n7,many,A\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        scan_table(spark, str(path), INVENTORY, "csv").collect()


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_read_fails_on_missing_columns(spark, frame, output_dir, file_format):
    OutputFolder(spark, output_dir, file_format).publish(
        "raw_inventory", frame("product_id long", [1])
    )
    with pytest.raises(
        SchemaError, match="lacks the columns stock_quantity, warehouse_location"
    ):
        Delivery(spark, output_dir, file_format)["raw_inventory"]


def test_read_widens_narrower_types_and_fails_on_incompatible_types(
    spark, frame, output_dir
):
    source_df = frame(
        "product_id int, stock_quantity string, warehouse_location string",
        [(7, "many", "A")],
    )
    OutputFolder(spark, output_dir).publish("raw_inventory", source_df)
    inventory_df = Delivery(spark, output_dir)["raw_inventory"]

    assert (inventory_df.schema, rows(inventory_df.select("product_id"))) == (
        INVENTORY,
        [7],
    )
    with pytest.raises(Exception, match="PARQUET_COLUMN_DATA_TYPE_MISMATCH"):
        inventory_df.collect()


def test_loaded_extracts_match_source_tables(
    spark, awkward_delivery, tmp_path, output_dir
):
    raw = Delivery(spark, awkward_delivery)
    OutputFolder(spark, str(tmp_path), "csv").publish_all(
        {name: raw[name] for name in RAW_TABLES}
    )

    profile_df = exchange.load_extracts(spark, str(tmp_path), output_dir)

    for name in RAW_TABLES:
        assert_same_table(
            Delivery(spark, output_dir)[name].toArrow(), raw[name].toArrow()
        )
    brands = rows(raw["raw_products"].select("brand"))
    expected_stats = (
        len(brands),
        *map(brands.count, (None, "", " Acme")),
        sum(len(brand or "") for brand in brands),
    )
    assert ("raw_products", "brand", *expected_stats) in rows(profile_df)


def test_csv_exports_have_headers_and_match_clean_tables(
    spark, awkward_delivery, output_dir
):
    exchange.export_clean_csv(spark, awkward_delivery, output_dir)

    for name, schema in CLEAN_TABLES.items():
        table_dir = Path(output_dir, f"{name}.csv")
        headers = {
            part.read_text(encoding="utf-8").partition("\n")[0]
            for part in table_dir.glob("part-*")
        }
        assert headers == {",".join(schema.names)}
        exported = scan_table(spark, str(table_dir), schema, "csv").toArrow()
        assert_matches_sql(
            exported,
            "split_returns" if name == "returns" else f"clean_{name}",
            awkward_delivery,
        )


def test_parse_csv_lines_loads_valid_rows_and_flags_bad_fields_or_values(frame):
    schema = frame("id long, note string, amount decimal(4,2)", []).schema
    expected = {
        '007,"a,""b""",-1.5': ("loaded", 7, 'a,"b"', Decimal("-1.50")),
        '"1","",': ("loaded", 1, "", None),
        "1,,99": ("loaded", 1, None, 99),
        **dict.fromkeys(
            ["1,a", "1,a,2,", '1,a"b,2', '1,"a"b,2', " "],
            ("bad_fields", None, None, None),
        ),
        **dict.fromkeys(
            [",a,1", " 1,a,1", "1,a,100", "1,a,1.234", '1,a,""'],
            ("bad_value", None, None, None),
        ),
    }
    parsed_df = parse_csv_lines(
        frame("line string", [*expected, None, "", "id,note,amount"]), "line", schema
    )
    assert_rows(parsed_df, [(line, *result) for line, result in expected.items()])


def test_publish_replaces_table_and_backs_up_previous_version(spark, frame, output_dir):
    output = OutputFolder(spark, output_dir)
    output.publish("table", frame("n int", [1]))
    assert rows(
        output.publish("table", output.read("table").selectExpr("n + 1 AS n"))
    ) == [2]
    (backup_dir,) = Path(output_dir, "_replaced").iterdir()
    assert rows(spark.read.parquet(str(backup_dir))) == [1]


def test_failed_validation_publishes_no_tables(spark, frame, output_dir):
    output = OutputFolder(spark, output_dir)
    output.publish("old", frame("n int", [1]))
    tables = {"old": frame("n int", [2]), "new": frame("n int", [-1])}

    with pytest.raises(DataQualityError, match="negative numbers.*-1"):
        output.publish_all(
            tables,
            lambda staged: require_no_violations(
                staged["new"].filter("n < 0"), "negative numbers"
            ),
        )

    assert (output.names(), rows(output.read("old"))) == (["old"], [1])


@pytest.mark.parametrize("renames_before_crash", range(6))
def test_interrupted_append_does_not_expose_partial_writes(
    spark, output_dir, monkeypatch, renames_before_crash
):
    output = OutputFolder(spark, output_dir)
    original_move = Folder.move
    rename_counter = itertools.count()
    output.publish("table", spark.range(1))

    def move_or_crash(folder, name, target):
        if next(rename_counter) == renames_before_crash:
            raise OSError("lost the file system")
        original_move(folder, name, target)

    monkeypatch.setattr(Folder, "move", move_or_crash)
    with pytest.raises(OSError, match="lost"):
        output.append("table", spark.range(1, 3, numPartitions=2))

    assert not output.has("table") or read_parquet_rows(output_dir, "table") == [
        {"id": 0}
    ]
    assert_rows(
        output.open_for_appends("table", pytest.fail),
        [0, 1, 2] if renames_before_crash else [0],
    )


def test_write_verifier_distinguishes_null_from_empty_string(frame):
    verifier = WriteVerifier(frame("note string", ["a", ""]), "notes")
    verifier.require_same_rows(materialize(verifier.rows, "notes"))
    with pytest.raises(DataQualityError, match="differs"):
        verifier.require_same_rows(frame("note string", ["a", None]))


def test_id_consistency_check_detects_conflicts_in_map_columns(spark):
    tagged_df = spark.range(2).selectExpr("7 AS id", "map('tag', id) AS tags")
    with pytest.raises(DataQualityError, match="differing rows"):
        require_consistent_ids(tagged_df, "id", "tagged")


def test_register_view_replaces_existing_view(spark, frame):
    register_view(frame("n int", [1]), "segment")
    assert (
        rows(register_view(frame("n int", [2]), "segment"))
        == rows(spark.sql("SELECT * FROM segment"))
        == [2]
    )


def test_materialize_writes_to_checkpoint_dir(spark, frame):
    (file,) = materialize(frame("n int", [1]), "test").inputFiles()
    assert get_checkpoint_dir(spark).removeprefix("file:") in file


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
