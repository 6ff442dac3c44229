"""Tests for CSV reading and writing, using synthetic records, many of them deliberately malformed."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests import brute_force
from tests.compare import assert_same_rows, rows_of
from tests.samples import create_df, write_lines
from tonegauge.operators.csv_quality import infer_column_types
from tonegauge.schemas import BIGINT, FILE_LINES, STRING, schema
from tonegauge.sources.csv_files import CsvLayout, read_csv, write_csv
from tonegauge.sources.csv_parts import read_records, unpack_files
from tonegauge.sources.tables import list_files

THREE_STRING_SCHEMA = schema(a=STRING, b=STRING, c=STRING)


def generate_random_csv(n_records, seed):
    rng = random.Random(seed)

    def generate_field():
        unquoted = rng.choice("a #\\") + "".join(
            rng.choices('a "\\é', k=rng.randrange(3))
        )
        quoted = "".join(
            rng.choices(["a", " ", ",", '\\"', "\\\\", "\\a", "\n"], k=rng.randrange(5))
        )
        return rng.choice(["", unquoted, f'"{quoted}"'])

    return "\n".join(
        ",".join(generate_field() for _ in range(rng.randint(1, 4)))
        for _ in range(n_records)
    )


def records_to_rows(records):
    return [
        tuple(field or None for field in [*fields, "", ""][:3]) for fields in records
    ]


def is_defined(line):
    try:
        brute_force.parse_csv_records(line)
    except brute_force.MalformedRecordError:
        return False
    return True


def test_multiline_mode_matches_reference_parser(spark, tmp_path):
    content = generate_random_csv(3000, seed=1)
    records = read_csv(
        spark,
        write_lines(tmp_path / "f.csv", "a,b,c", content),
        THREE_STRING_SCHEMA,
        multiline=True,
    )
    expected = records_to_rows(brute_force.parse_csv_records(content))
    assert_same_rows(records, expected)
    assert records.count() == len(expected)


def test_single_line_mode_parses_each_line_independently(spark, tmp_path):
    lines = [
        "a,b,c",
        *filter(is_defined, generate_random_csv(3000, seed=2).split("\n")),
    ]
    records = read_csv(
        spark, write_lines(tmp_path / "f.csv", "a,b,c", *lines), THREE_STRING_SCHEMA
    )
    assert_same_rows(
        records,
        records_to_rows(
            fields for line in lines for fields in brute_force.parse_csv_records(line)
        ),
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_reads_very_long_lines(spark, tmp_path, multiline):
    path = write_lines(
        tmp_path / "f.csv", "a,b,c", "x," * 50_000 + '"y"', '"' + 'z\\"' * 50_000 + '"'
    )
    records = read_csv(spark, path, THREE_STRING_SCHEMA, multiline=multiline)
    assert_same_rows(records, [("x", "x", "x"), ('z"' * 50_000, None, None)])


def test_malformed_or_overflowing_integers_parse_as_null(spark, tmp_path):
    path = write_lines(
        tmp_path / "f.csv", "n", "+7", "-8", " 9", "1.0", "9223372036854775808"
    )
    assert_same_rows(
        read_csv(spark, path, schema(n=BIGINT)),
        [(7,), (-8,), (None,), (None,), (None,)],
    )


def test_write_read_round_trip_preserves_values(spark, tmp_path):
    rng = random.Random(3)
    rows = [
        tuple("".join(rng.choices('a ,"\\\n\r\t#é😀', k=3)) for _ in range(3))
        for _ in range(1000)
    ]
    rows += [(None, None, None), (" ", None, None)]
    write_csv(create_df(spark, rows, THREE_STRING_SCHEMA), str(tmp_path / "out"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "out"), THREE_STRING_SCHEMA, multiline=True),
        rows,
    )


def test_lists_and_reads_paths_with_special_characters(spark, tmp_path):
    for name in ["a b.csv", "[1]{x}*.csv", "100%25.csv", "deep/é.csv", "_hidden.csv"]:
        write_lines(tmp_path / name, "a,b,c", "1,2,3")
    records = read_csv(
        spark, list_files(spark, str(tmp_path)), THREE_STRING_SCHEMA, with_source=True
    )
    assert records.select("file_id").distinct().count() == 4


def unpack(spark, output_dir, files, lines_per_part):
    rows = [
        (file_id, line_no, line)
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    random.Random(0).shuffle(rows)
    unpack_files(create_df(spark, rows, FILE_LINES), str(output_dir), lines_per_part)
    return str(output_dir)


def test_large_files_are_split_only_at_record_boundaries(spark, tmp_path):
    content = (
        generate_random_csv(300, seed=4)
        + '\n1,"'
        + "inside,quotes\n" * 40
        + '",3'
        + "\n1,2,3" * 40
    )
    parts_dir = unpack(
        spark, tmp_path / "out", {7: ["a,b,c", *content.split("\n")], 8: ["a,b,c"]}, 11
    )
    assert len(list_files(spark, parts_dir)) > 20
    records = read_csv(
        spark, parts_dir, THREE_STRING_SCHEMA, multiline=True, with_source=True
    ).drop("source_file")
    assert_same_rows(
        records,
        [(7, *row) for row in records_to_rows(brute_force.parse_csv_records(content))],
    )


def test_large_file_is_read_into_multiple_partitions(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "400")
    content = generate_random_csv(600, seed=5)
    write_lines(tmp_path / "file_id=1/large.csv", "a,b,c", content)
    write_lines(tmp_path / "file_id=2/small.csv", "a,b,c", '1,"2', '",3')
    records = read_records(
        spark, str(tmp_path), THREE_STRING_SCHEMA, max_uncut_bytes=400
    )
    expected = [
        (1, *row) for row in records_to_rows(brute_force.parse_csv_records(content))
    ]
    assert_same_rows(records, [*expected, (2, "1", "2\n", "3")])
    assert records.select(spark_partition_id()).distinct().count() > 4


def test_large_files_with_same_file_id_are_parsed_separately(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "500")
    contents = [generate_random_csv(200, seed) for seed in (6, 7)]
    for index, content in enumerate(contents):
        write_lines(tmp_path / f"file_id=1/{index}.csv", 'a,"b', 'b",c', content)
    expected = [
        (1, *row)
        for content in contents
        for row in records_to_rows(brute_force.parse_csv_records(content))
    ]
    for max_unsplit_bytes in (500, 1 << 20):
        assert_same_rows(
            read_records(
                spark,
                str(tmp_path),
                THREE_STRING_SCHEMA,
                max_uncut_bytes=max_unsplit_bytes,
            ),
            expected,
        )


@pytest.mark.parametrize(
    "lines", [['1,"text', '",3', *["1,2,3"] * 198], ['1,"', *["x"] * 8, '",3'] * 20]
)
def test_splits_files_with_ambiguous_lines_or_long_multiline_fields(
    spark, tmp_path, lines
):
    parts_dir = unpack(spark, tmp_path / "out", {1: ["a,b,c", *lines]}, 10)
    assert len(list_files(spark, parts_dir)) >= 20
    expected = records_to_rows(brute_force.parse_csv_records("\n".join(lines)))
    assert_same_rows(
        read_csv(spark, parts_dir, THREE_STRING_SCHEMA, multiline=True), expected
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_skips_only_empty_and_all_space_lines(spark, tmp_path, multiline):
    path = write_lines(tmp_path / "f.csv", "a,b,c", "\t", "", "  ", " \x01 ", "1,2,3")
    expected = [("\t", None, None), (" \x01 ", None, None), ("1", "2", "3")]
    assert_same_rows(
        read_csv(spark, path, THREE_STRING_SCHEMA, multiline=multiline), expected
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_crlf_and_lf_line_endings_parse_identically(spark, tmp_path, multiline):
    lines = ["a,b,c", *generate_random_csv(1000, seed=8).split("\n")]
    lines = lines if multiline else list(filter(is_defined, lines))
    crlf_path = write_lines(tmp_path / "windows.csv", *(f"{line}\r" for line in lines))
    expected = read_csv(
        spark,
        write_lines(tmp_path / "unix.csv", *lines),
        THREE_STRING_SCHEMA,
        multiline=multiline,
    )
    records = read_csv(
        spark,
        crlf_path,
        THREE_STRING_SCHEMA,
        CsvLayout(windows_line_ends=True),
        multiline=multiline,
    )
    assert_same_rows(records, expected)


def test_columns_are_resolved_by_header_per_file(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "200")
    input_dir = str(tmp_path)
    layout = CsvLayout(by_header=True, windows_line_ends=True)
    write_lines(tmp_path / "plain.csv", "\ufeffa,b,c", "1,2,3")
    write_lines(tmp_path / "turned.csv", '"x,a",C,"A",B\r', *["x,3,1,\r"] * 100)
    expected = [("1", "2", "3"), *[("1", None, "3")] * 100]
    assert_same_rows(read_csv(spark, input_dir, THREE_STRING_SCHEMA, layout), expected)
    assert_same_rows(
        read_records(
            spark, input_dir, THREE_STRING_SCHEMA, layout, max_uncut_bytes=200
        ).drop("file_id"),
        expected,
    )
    write_lines(tmp_path / "lacking.csv", "a,c")
    with pytest.raises(ValueError, match="lacking.csv lacks b"):
        read_records(spark, input_dir, THREE_STRING_SCHEMA, layout)


def test_explicit_column_order_must_include_all_schema_columns(spark, tmp_path):
    path = write_lines(tmp_path / "f.csv", "header", "3,x,1,2")
    assert rows_of(
        read_csv(spark, path, THREE_STRING_SCHEMA, CsvLayout("c, note, a, b"))
    ) == [("1", "2", "3")]
    with pytest.raises(ValueError, match="lack c"):
        read_csv(spark, path, THREE_STRING_SCHEMA, CsvLayout("a,b"))


@pytest.mark.parametrize("lines_per_part", [2, 100])
def test_single_value_widens_inferred_column_type(spark, tmp_path, lines_per_part):
    files = {
        1: ["x,7", "1,2147483648,1", "-2147483648,1,1.5", "+3,,1"],
        2: ["x,y,z", "9223372036854775808, 1,"],
        3: ["", "1"],
    }
    parts_dir = unpack(spark, tmp_path / "out", files, lines_per_part)
    records = read_csv(
        spark,
        parts_dir,
        THREE_STRING_SCHEMA,
        multiline=True,
        with_source=True,
        skip_header=False,
    )
    assert rows_of(infer_column_types(records, THREE_STRING_SCHEMA.names)) == [
        (1, 1, "x", "int", 3, 0),
        (1, 2, "7", "bigint", 2, 0),
        (1, 3, None, "double", 3, 0),
        (2, 1, "x", "double", 1, 0),
        (2, 2, "y", "string", 1, 1),
        (2, 3, "z", "string", 0, 0),
        (3, 1, None, "int", 1, 0),
        (3, 2, None, "string", 0, 0),
        (3, 3, None, "string", 0, 0),
    ]
