"""Tests that CSV records are loaded into bronze unchanged or quarantined intact. All data is synthetic."""

import csv
import random
from pathlib import Path

import pytest

from ledgerloom.bronze import deliveries, layer
from ledgerloom.entities import BRANCHES, TRANSACTIONS
from tests.odd_tables import HEADER, generate_edge_case_lines
from tests.support import bag, settings


def test_rejects_source_with_reordered_columns(lake, tmp_path):
    path = tmp_path / "branches.csv"
    path.write_text(
        "branch_id,branch_name,state,city,branch_type\nB1,Ash,North,Elm,URBAN\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        layer.load_source(lake, str(path), BRANCHES)
    assert not lake.table("bronze", BRANCHES.name).exists()


def _write_transactions(path: Path, *records: str, ending: str = "\n") -> str:
    path.write_bytes("".join(line + ending for line in (HEADER, *records)).encode())
    return str(path)


@pytest.mark.parametrize("ending", ["\r\n", "\n", "\r"])
def test_preserves_quoted_line_breaks_for_any_line_ending(lake, tmp_path, ending):
    values = ["a\r\nb", "a\nb", "a\rb", "\r\n", "a\r", "\n\n", 'a"\r\n"', "plain", None]
    rows = [
        (f"B{i}", value, "Elm", None, last_value)
        for i, value in enumerate(values)
        for last_value in values
    ]
    (tmp_path / "branches").mkdir()
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        with open(tmp_path / "branches" / f"{quoting}.csv", "w", newline="") as file:
            csv.writer(file, lineterminator=ending, quoting=quoting).writerows(
                [BRANCHES.columns, *rows]
            )
    bronze_df = layer.load_source(lake, str(tmp_path / "branches"), BRANCHES)
    assert bag(bronze_df.select(BRANCHES.columns)) == bag(rows * 2)


@pytest.mark.parametrize("endings", [("\n", "\r\n"), ("\r\n", "\n")])
def test_rejects_source_with_mixed_line_endings_across_files(lake, tmp_path, endings):
    (tmp_path / "mixed").mkdir()
    for row_count, ending in enumerate(endings, start=1):
        _write_transactions(
            tmp_path / "mixed" / f"{row_count}.csv",
            *["T1,,,,,,,1,,,ATM"] * row_count,
            ending=ending,
        )
    with pytest.raises(Exception, match="header"):
        layer.load_source(lake, str(tmp_path / "mixed"), TRANSACTIONS)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_malformed_records_are_quarantined_intact_and_cleared_by_clean_load(
    lake, tmp_path, ending
):
    valid_record = "T1,,,,,,,9.5,,,"
    malformed_records = ["T2,,,,,,,1,,,,extra", "T3,,short", 'T4,,,,,,,"12,75",,,']
    path = _write_transactions(
        tmp_path / "dirty.csv",
        malformed_records[0],
        valid_record,
        *malformed_records[1:],
        ending=ending,
    )
    assert bag(
        layer.load_source(lake, path, TRANSACTIONS).select("transaction_id", "amount")
    ) == bag([("T1", 9.5)])
    quarantined_rows = (
        layer.malformed_records_table(lake, TRANSACTIONS).read().collect()
    )
    assert (
        sorted(row.malformed_record.strip() for row in quarantined_rows)
        == malformed_records
    )
    assert (
        all(row.file_path.endswith("dirty.csv") for row in quarantined_rows)
        and layer.count_malformed(lake) == 3
    )

    layer.load_source(
        lake, _write_transactions(tmp_path / "clean.csv", valid_record), TRANSACTIONS
    )
    assert layer.count_malformed(lake) == 0


def test_single_line_mode_splits_input_and_rejects_multiline_records(
    spark, lake, tmp_path
):
    records = [f'T{i},,"a,""b""",,,,,{i},,,' for i in range(2000)]
    path = _write_transactions(tmp_path / "large.csv", *records, ending="\r\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        multiline_df, single_line_df = (
            layer.load_source(lake, path, TRANSACTIONS, single_line)
            for single_line in (False, True)
        )
    assert len(multiline_df.inputFiles()) == 1 and len(single_line_df.inputFiles()) > 5
    assert bag(single_line_df.select(TRANSACTIONS.columns)) == bag(
        multiline_df.select(TRANSACTIONS.columns)
    )

    multiline_path = _write_transactions(
        tmp_path / "broken.csv", 'T1,,,,,,,1,,,"two\nlines"'
    )
    with pytest.raises(Exception, match="MALFORMED"):
        layer.load_source(lake, multiline_path, TRANSACTIONS, single_line=True)
    assert lake.table("bronze", TRANSACTIONS.name).read().count() == 2000


def _split_strictly(line: str) -> list[str] | None:
    """Split a CSV line into fields, or return None if re-serialising them with the same quoting changes the line."""
    fields = next(csv.reader([line]))
    remaining = line + ","
    for field in fields:
        is_quoted = remaining.startswith('"')
        serialised = '"' + field.replace('"', '""') + '",' if is_quoted else field + ","
        if not remaining.startswith(serialised) or (not is_quoted and '"' in field):
            return None
        remaining = remaining[len(serialised) :]
    return fields


def _expected_parse_result(line: str) -> str | list:
    """Return the parsed values of a line, or the rejection reason if it is malformed."""
    fields = _split_strictly(line)
    if fields is None or len(fields) != len(TRANSACTIONS.columns):
        return "WRONG_FIELD_COUNT"
    values = [field or None for field in fields]
    if set(fields[7]) - set("0123456789 +-.eE"):
        return "BAD_AMOUNT"
    try:
        values[7] = values[7] and float(values[7])
    except ValueError:
        return "BAD_AMOUNT"
    return values


@pytest.mark.parametrize("line_ending", ["\n", "\r\n"])
def test_lines_are_loaded_or_quarantined_with_line_numbers_across_splits(
    spark, lake, tmp_path, line_ending
):
    rng = random.Random(17)
    expected_loaded, expected_rejected = [], []
    for name in ("monday/cards 100%+.csv", "tuesday/cards 100%+.csv", "wires.csv"):
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        lines = generate_edge_case_lines(400, rng)
        path.write_bytes(line_ending.join([HEADER, *lines]).encode())
        for line_number, line in enumerate(lines, start=2):
            if line and isinstance(parse_result := _expected_parse_result(line), str):
                expected_rejected.append((path.name, line_number, line, parse_result))
            elif line:
                expected_loaded.append((*parse_result, path.name))

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        deliveries.load_files(lake, str(tmp_path / "landing"))

    assert min(len(expected_loaded), len(expected_rejected)) > 300
    assert bag(deliveries.loaded_table(lake).read().drop("ingestion_timestamp")) == bag(
        expected_loaded
    )
    assert bag(deliveries.malformed_table(lake).read()) == bag(expected_rejected)
