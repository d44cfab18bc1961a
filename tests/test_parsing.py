"""Tests for parsing and validating corpus lines. The malformed lines are synthetic."""

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import assert_rows_equal, create_df
from wordcast.operators.records import (
    MalformedCorpusError,
    validate_lines,
    validate_yearly_lines,
    parse_records,
    split_records_and_rejects,
)

EXPECTED_VERDICTS = {
    "a\t1": "ok",
    "a b c  \t+5": "ok",
    '" a b\t007\tignored': "ok",
    "a\t9223372036854775807": "ok",
    None: "empty",
    "": "empty",
    "a b c": "no_tab",
    "a\t": "bad_weight",
    "a\t-2": "bad_weight",
    "a\t5.0": "bad_weight",
    "a\t 5": "bad_weight",
    "a\t5\u2028": "bad_weight",
    "a\t9223372036854775808": "bad_weight",
    " a\tx": "bad_weight",
    " a\t1": "empty_token",
    "a  b\t1": "empty_token",
    "  \t1": "empty_token",
}


def create_lines_df(spark, lines):
    return create_df(
        spark, [("corpus.txt", line) for line in lines], "file_name string, line string"
    )


def test_validation_assigns_first_matching_verdict(spark):
    assert_rows_equal(
        validate_lines(create_lines_df(spark, EXPECTED_VERDICTS)).select(
            "line", "verdict"
        ),
        EXPECTED_VERDICTS.items(),
    )


def test_malformed_lines_are_dropped_or_fail_the_job(spark):
    lines_df = create_lines_df(spark, EXPECTED_VERDICTS)
    assert_rows_equal(
        parse_records(lines_df, on_malformed="drop"),
        [("a", 1), ("a b c", 5), ('" a b', 7), ("a", 2**63 - 1)],
    )
    with pytest.raises(SparkRuntimeException, match="malformed corpus line"):
        parse_records(lines_df).collect()
    with pytest.raises(ValueError, match="on_malformed"):
        parse_records(lines_df, on_malformed="ignore")


@pytest.mark.parametrize(("count_field", "total"), [(1, 3981), (2, 7)])
def test_count_field_is_configurable(spark, count_field, total):
    records_df, _ = split_records_and_rejects(
        create_lines_df(spark, ["a b c\t1990\t3\t2\t1", "a b c\t1991\t4\t2\t1"]),
        count_field,
    )
    assert_rows_equal(records_df, [("a b c", total)])


def test_records_and_rejects_account_for_every_line(spark):
    lines_df = create_lines_df(spark, ["a b\t2", "a b \t3", "a b", "a b", None])
    records_df, rejected_df = split_records_and_rejects(lines_df)
    assert_rows_equal(records_df, [("a b", 5)])
    assert_rows_equal(
        rejected_df,
        [("corpus.txt", "no_tab", "a b", 2), ("corpus.txt", "empty", None, 1)],
    )
    with pytest.raises(MalformedCorpusError, match="3 malformed lines"):
        split_records_and_rejects(lines_df, strict=True)


def test_yearly_lines_require_five_valid_fields(spark):
    expected_verdicts = {
        "a b \t1999\t+3\t2\t1": "ok",
        "a\t1999\t3\t2": "field_count",
        "a\t1999\t3\t2\t1\t": "field_count",
        "a\t19991999\t3\t2\t1": "bad_year",
        "a\t+999\t3\t2\t1": "bad_year",
        "a\t1999\t3\t2\tx": "bad_weight",
        " a\t1999\t3\t2\t1": "empty_token",
    }
    assert_rows_equal(
        validate_yearly_lines(create_lines_df(spark, expected_verdicts)).select(
            "line", "verdict"
        ),
        expected_verdicts.items(),
    )
