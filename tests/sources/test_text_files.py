"""Test JSON and CSV parsing against Python's parsers. Inputs are synthetic and some are deliberately malformed."""

import csv
import io
import json
from collections import Counter
from random import Random

import pytest

from tests.comparison import to_row_multiset
from ticketlake.plans.bronze import run_bronze
from ticketlake.plans.queries import load_csv_files
from ticketlake.plans.text_intake import land_text_files, skipped_files_table
from ticketlake.sandbox import FIRST_RUN
from ticketlake.schemas import REQUEST_COLUMNS
from ticketlake.sources.datasets import SCHEMAS, read_dataset
from ticketlake.sources.text_files import (
    parse_csv_requests,
    parse_json_requests,
    read_text_files,
    find_unreadable_files,
)

MALFORMED_JSON = [
    *(
        "",
        "null",
        "[null]",
        "[1]",
        '["a"]',
        "[[{}]]",
        '{"request_id": "a"}',
        '[{"request_id": "a"}, 5]',
    ),
    *('[{"request_id": "a"}, {"req', '[{"request_id": "a"},]', "[{'request_id': 'a'}]"),
    *(
        '[{"request_id": "a"}] trailing',
        '[{"request_id": "a"}],[{}]',
        '[{"request_id": "a"}]]',
    ),
]


def make_files_df(spark, file_contents: dict[str, str]):
    return spark.createDataFrame(list(file_contents.items()), SCHEMAS["request_files"])


def parse_with_python(file_contents: dict[str, str]) -> Counter:
    row_counts = Counter()
    for name, text in file_contents.items():
        records = [
            record for record in csv.reader(io.StringIO(text, newline="")) if record
        ]
        for record in records[1:]:
            row_counts[
                name, *map(dict(zip(records[0], record)).get, REQUEST_COLUMNS)
            ] += 1
    return row_counts


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
def test_csv_parsing_matches_python_on_stored_files(spark, request, tables):
    dataset_dir = request.getfixturevalue(tables)
    files = read_dataset(spark, dataset_dir, "request_files").collect()
    expected = parse_with_python(
        {name: text for name, text in files if name.lower().endswith(".csv")}
    )
    assert to_row_multiset(load_csv_files(spark, dataset_dir)) == expected


def test_csv_parsing_matches_python_on_random_files(spark):
    rng = Random(4)
    file_contents = {"empty.csv": "", "header.CSV": "request_id,location"}
    tokens = [
        "a",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\\",
        "é",
        "😀",
        "\t",
        "#",
        "null",
    ]
    for i in range(80):
        header = rng.sample(
            [*REQUEST_COLUMNS, "extra", "Request_ID", " location"], rng.randint(1, 6)
        )
        records = [
            [
                "".join(rng.choices(tokens, k=rng.randint(0, 4)))
                for _ in range(rng.randint(0, 7))
            ]
            for _ in range(rng.randint(0, 6))
        ]
        buffer = io.StringIO()
        line_ending = rng.choice(["\n", "\r\n"])
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerows(
            [header, *records, *records[:1]]
        )
        file_contents[f"{i}.csv"] = buffer.getvalue().removesuffix(
            rng.choice(["", line_ending])
        )
    assert to_row_multiset(
        parse_csv_requests(make_files_df(spark, file_contents))
    ) == parse_with_python(file_contents)


def test_preserves_long_comment_in_csv_and_json(spark):
    comment = 'a "log", line\n' * 20_000
    quoted = '"' + comment.replace('"', '""') + '"'
    files_df = make_files_df(
        spark,
        {
            "a.csv": f"latest_comment\n{quoted}",
            "a.json": json.dumps([{"latest_comment": comment}]),
        },
    )
    for requests_df in (parse_csv_requests(files_df), parse_json_requests(files_df)):
        assert [row.latest_comment for row in requests_df.collect()] == [comment]


def test_json_values_are_read_as_strings_and_field_names_are_case_sensitive(spark):
    text = ' [{"request_id": 12, "orderType": false, "location": " \\u00e9 ", "Department": "x"}, {}]\n'
    requests_df = parse_json_requests(make_files_df(spark, {"a.Json": text}))
    actual = to_row_multiset(
        requests_df, "request_id", "orderType", "location", "department"
    )
    assert actual == Counter([("12", "false", " é ", None), (None, None, None, None)])


def test_rejects_entire_json_file_unless_it_is_a_single_array_of_objects(spark):
    malformed_files = {f"{i}.json": text for i, text in enumerate(MALFORMED_JSON)}
    files_df = make_files_df(
        spark, {**malformed_files, "none.json": "[]", "a.json.bak": "[{}]"}
    )
    assert parse_json_requests(files_df).isEmpty()
    expected = [
        ("a.json.bak", "unsupported"),
        *((name, "rejected") for name in malformed_files),
    ]
    assert to_row_multiset(find_unreadable_files(files_df)) == Counter(expected)


def test_ingests_folder_of_text_files_into_bronze(lake, tmp_path):
    (tmp_path / "nested").mkdir()
    for name, text in {
        "a.csv": "request_id\na",
        "nested/b.json": '[{"request_id": "b"}]',
        "c.xml": "<c/>",
    }.items():
        (tmp_path / name).write_text(text)
    land_text_files(lake, read_text_files(lake.spark, str(tmp_path)))
    run_bronze(lake, FIRST_RUN)
    assert to_row_multiset(lake.bronze().read(), "request_id") == Counter(
        [("a",), ("b",)]
    )
    assert to_row_multiset(skipped_files_table(lake).read(), "finding") == Counter(
        [("unsupported",)]
    )
