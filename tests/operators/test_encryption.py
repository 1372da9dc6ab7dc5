"""Tests for field-level encryption and decryption. All addresses, emails and keys are fake."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import concat, lit

from placevault.operators.encryption import (
    TokenFormat,
    decrypt_fields,
    dedup_encrypted,
    encrypt_fields,
)
from placevault.runtime.scratch import materialise
from tests.support.ciphers import make_test_key
from tests.support.execution import largest_task_share, get_query_plan
from tests.support.places import make_keys_df
from tests.support.rows import assert_rows_equal, column, table

ID_COLUMN = "placeid"
FIELDS = ["home.street", "email"]
SCHEMA = "placeid bigint, home struct<street: string, city: string>, email string"


@pytest.fixture(scope="module")
def keys(spark):
    return make_keys_df(spark, 1, 2, unusable=(3,))


def make_people_df(spark, *ids):
    return table(spark, SCHEMA, [(n, ("Laan", "Gent"), "a@mail.example") for n in ids])


@pytest.mark.parametrize("tokens_repeat", [False, True])
@pytest.mark.parametrize("token_format", TokenFormat)
def test_encrypt_decrypt_round_trip(spark, keys, token_format, tokens_repeat):
    rows = [(1, ("Rue é\n", "Gent"), ""), (1, (None, None), " "), (2, None, None)] * 2
    source_df = table(spark, SCHEMA, rows)
    encrypted_df = materialise(
        encrypt_fields(source_df, keys, ID_COLUMN, FIELDS, token_format=token_format)
    )
    assert encrypted_df.schema == source_df.schema
    duplicated_df = encrypted_df.union(encrypted_df)
    decrypted_df = decrypt_fields(
        duplicated_df,
        keys,
        ID_COLUMN,
        FIELDS,
        token_format=token_format,
        tokens_repeat=tokens_repeat,
    )
    assert_rows_equal(decrypted_df, rows * 2)


@pytest.mark.parametrize("token_format", TokenFormat)
def test_encryption_is_randomised_and_evaluated_once_per_row(spark, keys, token_format):
    constant_df = spark.range(50).select(
        lit(1).alias(ID_COLUMN), lit("same").alias("email")
    )
    encrypted_df = encrypt_fields(
        constant_df, keys, ID_COLUMN, ["email"], token_format=token_format
    )
    pairs = encrypted_df.select("email", concat("email", lit(""))).collect()
    assert len(dict(pairs)) == 50
    assert all(token == copy for token, copy in pairs)


@pytest.mark.parametrize(
    "stranger", [3, 4, None], ids=["unusable key", "no key", "no id"]
)
def test_row_without_usable_key_never_leaks_plaintext(spark, keys, stranger):
    source_df = make_people_df(spark, stranger)
    with pytest.raises(SparkRuntimeException, match="no usable key for placeid"):
        encrypt_fields(source_df, keys, ID_COLUMN, FIELDS).collect()
    assert encrypt_fields(
        source_df, keys, ID_COLUMN, FIELDS, on_missing_key="drop"
    ).isEmpty()
    nulled_df = encrypt_fields(
        source_df, keys, ID_COLUMN, FIELDS, on_missing_key="null"
    )
    assert_rows_equal(nulled_df, [(stranger, (None, "Gent"), None)])


@pytest.mark.parametrize("tokens_repeat", [False, True])
def test_decrypt_nulls_fields_or_drops_rows_when_key_is_missing(
    spark, keys, tokens_repeat
):
    encrypted_df = materialise(
        encrypt_fields(make_people_df(spark, 1, 2), keys, ID_COLUMN, FIELDS)
    )
    args = (encrypted_df, make_keys_df(spark, 1), ID_COLUMN, FIELDS)
    nulled_df = decrypt_fields(
        *args, count_unopened_as="n", tokens_repeat=tokens_repeat
    )
    assert_rows_equal(
        nulled_df.select(ID_COLUMN, "home.street", "n"), [(1, "Laan", 0), (2, None, 2)]
    )
    filtered_df = decrypt_fields(
        *args, on_missing_key="drop", tokens_repeat=tokens_repeat
    )
    assert_rows_equal(filtered_df, make_people_df(spark, 1))


def test_undecryptable_value_raises_or_becomes_null(spark, keys):
    partially_encrypted_df = encrypt_fields(
        make_people_df(spark, 1), keys, ID_COLUMN, ["email"]
    )
    with pytest.raises(
        SparkRuntimeException, match="home.street does not open for placeid 1"
    ):
        decrypt_fields(partially_encrypted_df, keys, ID_COLUMN, FIELDS).collect()
    nulled_df = decrypt_fields(
        partially_encrypted_df, keys, ID_COLUMN, FIELDS, on_error="null"
    )
    assert_rows_equal(nulled_df, [(1, (None, "Gent"), "a@mail.example")])


def test_rejects_invalid_on_missing_key_option(spark, keys):
    with pytest.raises(ValueError, match="on_missing_key must be one of"):
        encrypt_fields(
            make_people_df(spark, 1), keys, ID_COLUMN, FIELDS, on_missing_key="skip"
        )


def test_query_plan_contains_no_key_material_or_python_udfs(spark, keys):
    decrypted_df = decrypt_fields(
        encrypt_fields(make_people_df(spark, 1), keys, ID_COLUMN, FIELDS),
        keys,
        ID_COLUMN,
        FIELDS,
    )
    plan = get_query_plan(decrypted_df, "extended")
    assert make_test_key(1) not in plan
    assert "Python" not in plan


def test_decryption_of_skewed_entity_is_balanced_across_tasks(spark, nothing_is_small):
    skewed_id_expr = "if(id % 3 = 0, 0, id % 500) AS placeid"
    source_df = spark.range(9000).selectExpr(skewed_id_expr, "string(id) AS email")
    keys_df = make_keys_df(spark, *range(500))
    encrypted_df = materialise(
        encrypt_fields(source_df, keys_df, ID_COLUMN, ["email"]).repartition(ID_COLUMN)
    )
    decrypted_df = decrypt_fields(encrypted_df, keys_df, ID_COLUMN, ["email"])
    assert_rows_equal(decrypted_df, source_df)
    assert largest_task_share(decrypted_df) < 1 / 5


def test_large_key_store_is_prefiltered_by_semi_join_for_small_input(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", 1000)
    keys_df = make_keys_df(spark, *range(1000))
    encrypted_df = encrypt_fields(
        make_people_df(spark, 7, -1), keys_df, ID_COLUMN, FIELDS, on_missing_key="null"
    )
    assert "BroadcastHashJoin LeftSemi" in get_query_plan(encrypted_df)
    decrypted_df = decrypt_fields(materialise(encrypted_df), keys_df, ID_COLUMN, FIELDS)
    assert_rows_equal(
        decrypted_df.select(ID_COLUMN, "home.street"), [(7, "Laan"), (-1, None)]
    )


def test_dedup_compares_encrypted_fields_by_plaintext(spark, keys, any_size):
    distinct_rows = [
        (1, ("laan", "Gent"), "a@mail.example"),
        (1, None, None),
        (1, (None, None), None),
    ]
    source_df = make_people_df(spark, 1, 1, 1, 2).union(
        table(spark, SCHEMA, distinct_rows)
    )
    stored_df = materialise(
        encrypt_fields(source_df, keys, ID_COLUMN, FIELDS).union(
            make_people_df(spark, 1, 1)
        )
    )
    result_df = dedup_encrypted(stored_df, keys, ID_COLUMN, FIELDS)
    assert get_query_plan(result_df).count("aesDecrypt") == len(FIELDS)
    assert sorted(column(result_df, "n_copies")) == [1, 1, 1, 1, 2, 3]
    assert result_df.drop("n_copies").exceptAll(stored_df).isEmpty()


def test_dedup_compares_unencrypted_columns_by_value(spark, keys):
    source_df = table(
        spark, "placeid bigint, email string, x double", [(1, "a", 0.0), (1, "a", -0.0)]
    )
    stored_df = materialise(encrypt_fields(source_df, keys, ID_COLUMN, ["email"]))
    assert column(
        dedup_encrypted(stored_df, keys, ID_COLUMN, ["email"]), "n_copies"
    ) == [2]
