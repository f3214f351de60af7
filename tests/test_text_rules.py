"""Text rules: edge cases on rows the tests build (all addresses and numbers are made up),
and the length law of masking on the odd tables."""

from pyspark.sql import functions as F

from tessera.functions.text import format_phone, is_valid_email, mask_email, tokens
from tessera.plans import people
from tessera.sources.tables import read_table


def test_mask_email_cases(spark):
    df = spark.createDataFrame([("ana@x.org",), ("ü@d.com",), ("Øyvind@y.no",), ("plain",), ("a@@b",), ("@b.c",), (None,)], "e string")
    got = [r[0] for r in df.select(mask_email("e")).collect()]
    assert got == ["a**@x.org", "ü@d.com", "Ø*****@y.no", "plain", None, None, None]


def test_masked_length_equals_input_length(spark, odd_dir):
    masked = people.mask_emails(spark, odd_dir).join(read_table(spark, odd_dir, "employees").select("employee_id", "email"), "employee_id")
    assert masked.where(F.col("masked_email").isNotNull() & (F.char_length("masked_email") != F.char_length("email"))).count() == 0


def test_email_validity_cases(spark):
    df = spark.createDataFrame([("a@b.c",), ("A@B.C",), ("ab.c",), ("a@b@c.d",), ("@b.c",), ("a@bc",), (" a@b.c ",), (None,)], "e string")
    assert [r[0] for r in df.select(is_valid_email("e")).collect()] == [True, True, False, False, False, False, True, False]


def test_phone_cases(spark):
    df = spark.createDataFrame([("5550001234",), ("555.000.1234",), ("+1 555 000 1234",), ("(555) 000-1234",), ("555000123",),
                                ("55500012345",), ("5550001234\n",), (" 5550001234",)], "p string")
    assert [r[0] for r in df.select(format_phone("p")).collect()] == [
        "555-000-1234", "invalid", "invalid", "invalid", "invalid", "invalid", "invalid", "invalid"]


def test_tokens_split_on_the_six_white_space_characters_only(spark):
    # A no-break space (U+00A0) is not a separator.
    df = spark.createDataFrame([("a b\tc\nd\re\ff\x0bg\u00a0h",), ("",), ("   ",)], "t string")
    got = [r[0] for r in df.select(tokens("t")).collect()]
    assert got == [["a", "b", "c", "d", "e", "f", "g\u00a0h"], [], []]
