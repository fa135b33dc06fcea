"""Tests for hashing, masking, tokenization, pseudonymization and role-based access. All personal data is synthetic."""

import hashlib
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from lakeward.frames import create_local_df
from lakeward.operators.protection import (
    select_columns_for_roles,
    hashed,
    masked,
    protect_columns,
    rekeyed,
    tokenized,
    with_email_pseudonym,
)
from tests.comparing import rows_of
from tests.conftest import NON_UTC_CONFIG, session_settings

POLICY = {"hr": ["ssn", "salary"], "finance": ["salary"]}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def apply_protection(spark, protect, values, data_type="string") -> list:
    df = create_local_df(spark, [(value,) for value in values], f"c {data_type}")
    return [row[-1] for row in protect(df).collect()]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(), min_size=1, max_size=30), st.text(max_size=5))
def test_hashes_tokens_and_masks_match_python(spark, values, salt):
    assert apply_protection(spark, lambda df: hashed(df, "c", salt=salt), values) == [
        sha256(salt + text) for text in values
    ]
    assert apply_protection(spark, lambda df: tokenized(df, "c"), values) == [
        sha256(text)[:16] for text in values
    ]
    assert apply_protection(spark, lambda df: masked(df, "c"), values) == [
        "X" * len(text) or None for text in values
    ]


@pytest.mark.parametrize("protect", [hashed, masked, tokenized, with_email_pseudonym])
def test_protection_preserves_nulls(spark, protect):
    assert apply_protection(spark, lambda df: protect(df, "c"), [None]) == [None]


def test_salted_hash_preserves_nulls(spark):
    assert apply_protection(spark, lambda df: hashed(df, "c", salt="s"), [None]) == [
        None
    ]


def test_masking_leaves_other_columns_unchanged(spark):
    # Synthetic test data.
    pets_df = create_local_df(
        spark, [("Rex", "dog"), ("Sir Hop", "rabbit")], "name string, kind string"
    )
    assert rows_of(masked(pets_df, "name")) == [("XXX", "dog"), ("XXXXXXX", "rabbit")]


def test_masking_supports_numbers_and_multi_character_symbols(spark):
    assert apply_protection(
        spark, lambda df: masked(df, "c", symbol="#-"), [120, 0], "int"
    ) == ["#-#-#-", "#-"]


@pytest.mark.parametrize(
    ("data_type", "value", "text"),
    [
        ("bigint", -12, "-12"),
        ("boolean", True, "True"),
        ("boolean", False, "False"),
        ("date", date(987, 1, 2), "0987-01-02"),
        ("decimal(5,2)", Decimal("1.50"), "1.50"),
        ("timestamp", datetime(2025, 3, 9, 2, 30, tzinfo=UTC), "2025-03-09 02:30:00"),
        (
            "timestamp",
            datetime(1969, 1, 2, 3, 4, 5, 120_000, tzinfo=UTC),
            "1969-01-02 03:04:05.120000",
        ),
        (
            "timestamp_ntz",
            datetime(2025, 3, 9, 2, 30, 0, 1),
            "2025-03-09 02:30:00.000001",
        ),
    ],
)
def test_tokenization_uses_python_string_representation(spark, data_type, value, text):
    with session_settings(spark, NON_UTC_CONFIG):
        assert apply_protection(
            spark, lambda df: tokenized(df, "c"), [value], data_type
        ) == [sha256(text)[:16]]


@pytest.mark.parametrize(
    ("email", "lenient", "strict"),
    [
        ("ann@ex.example", "49915e0d@ex.example", "49915e0d@ex.example"),
        ("ann@", "49915e0d@", "49915e0d@"),
        ("@ex.example", "e3b0c442@ex.example", "e3b0c442@ex.example"),
        ("a@b@c", "a@b@c", None),
        ("plain", "plain", None),
        ("", None, None),
    ],
)
def test_email_pseudonyms(spark, email, lenient, strict):
    assert apply_protection(
        spark, lambda df: with_email_pseudonym(df, "c"), [email]
    ) == [lenient]
    assert apply_protection(
        spark, lambda df: with_email_pseudonym(df, "c", keep_malformed=False), [email]
    ) == [strict]


@pytest.mark.parametrize("protect", [hashed, masked, tokenized])
def test_protecting_missing_column_raises(spark, protect):
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        protect(create_local_df(spark, [("x",)], "c string"), "typo")


def test_column_names_with_dots_and_backticks(spark):
    df = create_local_df(spark, [("ab", "cd")], "`a.b` string, `c``d` string")
    result_df = masked(hashed(df, "a.b"), "c`d")
    assert result_df.columns == df.columns
    assert rows_of(result_df) == [(sha256("ab"), "XX")]


@pytest.mark.parametrize(
    ("roles", "visible"),
    [
        ([], ["id", "name"]),
        (["intern"], ["id", "name"]),
        (["finance"], ["id", "salary", "name"]),
        (["finance", "hr"], ["id", "salary", "name", "ssn"]),
    ],
)
def test_role_grants_are_additive_and_preserve_column_order(spark, roles, visible):
    people_df = create_local_df(
        spark, [], "id int, salary int, name string, ssn string"
    )
    assert select_columns_for_roles(people_df, roles, POLICY).columns == visible


def test_policy_is_case_insensitive_by_default(spark):
    people_df = create_local_df(spark, [], "id int, SSN string")
    assert select_columns_for_roles(people_df, [], POLICY).columns == ["id"]
    assert select_columns_for_roles(
        people_df, [], POLICY, case_sensitive=True
    ).columns == ["id", "SSN"]


def test_rejects_roles_passed_as_string(spark):
    with pytest.raises(TypeError):
        select_columns_for_roles(create_local_df(spark, [], "id int"), "hr", POLICY)


def test_rekeying_preserves_rows_and_removes_old_hashes(spark, as_if_large):
    hashed_df = hashed(
        create_local_df(spark, [("a",)] * 3 + [("gone",), (None,)], "id string"),
        "id",
        salt="old",
    )
    known_ids_df = create_local_df(
        spark, [("a",), ("a",), ("unused",), (None,)], "code string"
    )
    expected = [(sha256("newa"), "rekeyed")] * 3 + [(None, "no_id"), (None, "unknown")]
    assert rows_of(rekeyed(hashed_df, "id", known_ids_df, "old", "new")) == expected


def test_protect_columns_replaces_each_column_in_place(spark):
    schema = "h string, t int, m string, d string, e string, k string"
    df = create_local_df(spark, [("a", 7, "bc", "x", "ann@ex.example", "y")], schema)
    result_df = protect_columns(
        df,
        {"h": "hash", "t": "token", "m": "mask", "d": "drop", "e": "email"},
        salt="s",
    )
    assert result_df.columns == ["h", "t", "m", "e", "k"]
    assert rows_of(result_df) == [
        (sha256("sa"), sha256("7")[:16], "XX", "49915e0d@ex.example", "y")
    ]


@pytest.mark.parametrize(
    "methods", [{"c": "scramble"}, {"typo": "drop"}, {"typo": "email"}]
)
def test_protect_columns_rejects_unknown_method_or_column(spark, methods):
    with pytest.raises((ValueError, AnalysisException), match="scramble|typo"):
        protect_columns(create_local_df(spark, [("x",)], "c string"), methods)
