"""Decoding queue messages into typed payment fields, and the ingest validation rules.

A body is parsed once into a VARIANT with `try_parse_json`: bad JSON, NaN, an empty
body and repeated keys give null instead of failing the batch.  One pass over it takes out the
payment fields, still as variants.  These and the checked fields each leave a generator
(`computed_once`), so that a later filter on a field reads its value instead of repeating the
parse inside the filter.  Each field is then
taken only when its JSON type fits (text from JSON strings, amount from JSON
numbers, is_fraud from JSON booleans), so `"12"` is not a number and the text
`"false"` is not a flag.  Everything is a built-in expression: no Python runs per row.
"""

from pyspark.sql import Column, DataFrame, functions as F

from paysift import rules
from paysift.operators.dedup import split_repeated
from paysift.schemas import MESSAGE_COLUMNS, PAYLOAD_TEXT_FIELDS

_NUMBER = r"^(BIGINT|DECIMAL.*|DOUBLE|FLOAT|INT|SMALLINT|TINYINT)$"

DECODED_COLUMNS = MESSAGE_COLUMNS[:4] + ["parsed"] + [
    "transaction_id", "timestamp", "sender_bank_code", "sender_bank_name", "sender_upi_id",
    "merchant_upi_id", "merchant_category_code", "merchant_category_name", "merchant_tier",
    "amount", "amount_is_number", "currency", "upi_app", "status", "failure_reason", "city",
    "device_type", "is_fraud",
]


_FIELDS = f"struct<{', '.join(f'{n}: variant' for n in [*PAYLOAD_TEXT_FIELDS, 'amount', 'is_fraud'])}>"


def _field(name: str) -> Column:
    return F.col("_fields")[name]


def _json_type(name: str) -> Column:
    return F.schema_of_variant(_field(name))


def _value(name: str, as_type: str) -> Column:
    return F.try_variant_get(_field(name), "$", as_type)


def deliveries(messages: DataFrame) -> DataFrame:
    """One row per delivery: rows identical in every column count once."""
    return messages.select(*MESSAGE_COLUMNS).dropDuplicates()


def deliveries_in_place(messages: DataFrame) -> DataFrame:
    """The same rows as `deliveries`, for jobs that write: only rows that may come again are shuffled."""
    once, again = split_repeated(messages.select(*MESSAGE_COLUMNS), *MESSAGE_COLUMNS)
    return once.unionByName(again.dropDuplicates())


def computed_once(df: DataFrame, fields: dict[str, Column], keep: list[str] | None = None) -> DataFrame:
    """The columns `keep` (default: all) and `fields`, which no later step computes again.

    The optimizer copies a projected expression into every filter and projection that uses
    it, once per mention.  It doesn't push anything through a generator, so the fields go
    through one that yields a single row.
    """
    keep = df.columns if keep is None else keep
    return df.select(*keep, F.struct(*[c.alias(n) for n, c in fields.items()]).alias("_once")).select(
        *keep, F.inline(F.array("_once")))


def parse_bodies(df: DataFrame) -> DataFrame:
    """Add `_fields` (the body's payment fields) and `parsed` (the body is one JSON object, no repeated key)."""
    return (computed_once(df, {"_fields": F.try_variant_get(F.try_parse_json("body"), "$", _FIELDS)})
            .withColumn("parsed", F.col("_fields").isNotNull()))


def typed_fields(df: DataFrame) -> DataFrame:
    """Typed payload fields from `_fields`, null when absent, JSON null or of another JSON type."""
    cols = {name: F.when(_json_type(name) == "STRING", _value(name, "string")) for name in PAYLOAD_TEXT_FIELDS}
    is_number = _json_type("amount").rlike(_NUMBER)
    cols["amount_is_number"] = F.when(F.col("parsed"), F.coalesce(is_number, F.lit(False)))
    cols["amount"] = F.when(is_number, _value("amount", "double"))
    cols["is_fraud"] = F.when(_json_type("is_fraud") == "BOOLEAN", _value("is_fraud", "boolean"))
    return df.withColumns(cols)


def decode_messages(messages: DataFrame) -> DataFrame:
    """One row per delivery with `parsed` and the payload fields typed by their JSON type."""
    return typed_fields(parse_bodies(deliveries(messages))).select(*DECODED_COLUMNS)


def _present(name: str) -> Column:
    f = _field(name)
    return f.isNotNull() & ~F.is_variant_null(f)


def _raw_text(name: str) -> Column:
    """A field as Python would print it after json.loads: strings bare, numbers as written."""
    return F.get_json_object(F.col("body"), f"$.{name}")


# Any JSON string, noted if it is "amount", and a JSON object or array that holds no other one.
_STRING = r'("amount")|"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_INNERMOST = r"[\[{][^\[\]{}]*[\]}]"


def amount_text() -> Column:
    """The body's own amount exactly as written; parsing would turn 12.50 into 12.5.

    Amounts inside nested objects don't count: other texts go first, then nested objects
    and arrays are taken out from the innermost outwards, as many times as there can be levels.
    """
    bare = F.regexp_replace("body", _STRING, "$1")
    levels = F.length(bare) - F.length(F.translate(bare, "{[", ""))
    inside = F.regexp_replace(bare, r"^\s*\{|\}\s*$", "")
    flat = F.aggregate(F.sequence(F.lit(1), F.greatest(levels, F.lit(1))), inside,
                       lambda text, _: F.regexp_replace(text, _INNERMOST, "0"))
    written = F.regexp_extract(flat, r'"amount"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    return F.coalesce(F.nullif(written, F.lit("")), _raw_text("amount"))


def reject_columns(df: DataFrame) -> DataFrame:
    """Add reject_code and reject_reason: the first ingest rule a parsed payload breaks.

    Order: a required field absent or null; amount not a JSON number; amount outside
    (0, limit]; bank code not exactly an accepted one; currency not exactly INR.
    Empty text counts as present.  Needs `_fields` and the typed fields.
    """
    bad_amount = (F.col("amount") <= 0) | (F.col("amount") > rules.MAX_AMOUNT)
    bank, cur = F.col("sender_bank_code"), F.col("currency")
    checks = [(~_present(name), "missing_field", F.lit(f"Missing field: {name}")) for name in rules.REQUIRED_FIELDS]
    checks += [
        (~F.col("amount_is_number"), "not_a_number", F.lit("Amount not a number")),
        (bad_amount, "invalid_amount", F.concat(F.lit("Invalid amount: "), amount_text())),
        (bank.isNull() | ~bank.isin(rules.ACCEPTED_BANKS), "unknown_bank",
         F.concat(F.lit("Unknown bank: "), F.coalesce(bank, _raw_text("sender_bank_code")))),
        (cur.isNull() | (cur != rules.CURRENCY), "invalid_currency",
         F.concat(F.lit("Invalid currency: "), F.coalesce(cur, _raw_text("currency")))),
    ]
    first = F.coalesce(*[F.when(failed, F.struct(F.lit(code).alias("code"), reason.alias("reason")))
                         for failed, code, reason in checks])
    found = df.withColumn("_failed", F.when(F.col("parsed"), first))
    return found.withColumns({"reject_code": F.col("_failed.code"), "reject_reason": F.col("_failed.reason")}).drop("_failed")


def mended_fields(df: DataFrame) -> DataFrame:
    """Put right what producers are known to get wrong; needs the typed fields and `_fields`.

    An amount given as text that reads as a JSON number is taken as that number, and a bank code
    that differs from an accepted one in case or outer white space only is taken as that one.
    """
    text = F.when(_json_type("amount") == "STRING", _value("amount", "string"))
    number = F.when(text.rlike(r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"), text.try_cast("double"))
    bank = F.upper(F.regexp_replace("sender_bank_code", r"(?U)^\s+|\s+\z", ""))
    return df.withColumns({
        "amount": F.coalesce("amount", number),
        "amount_is_number": F.col("amount_is_number") | number.isNotNull(),
        "sender_bank_code": F.when(bank.isin(rules.ACCEPTED_BANKS), bank).otherwise(F.col("sender_bank_code"))})


def checked(df: DataFrame, mend: bool = False) -> DataFrame:
    """Messages with their typed fields and the first ingest rule each breaks, every value computed once."""
    typed = typed_fields(parse_bodies(df))
    found = reject_columns(mended_fields(typed) if mend else typed)
    added = {c: F.col(c) for c in found.columns if c not in df.columns and c != "_fields"}
    return computed_once(found, added, df.columns)


def validate_events(messages: DataFrame) -> DataFrame:
    """Parsed deliveries with the first failing ingest rule's code and reason (null when valid)."""
    d = checked(deliveries(messages)).filter(F.col("parsed"))
    return d.select("message_id", "batch_id", "received_at", "transaction_id", "reject_code", "reject_reason")


def reject_summary(messages: DataFrame) -> DataFrame:
    """Deliveries and distinct transactions per validation outcome (error, a reject code, or valid)."""
    d = checked(deliveries(messages))
    outcome = (F.when(~F.col("parsed"), "error")
               .when(F.col("reject_code").isNotNull(), F.col("reject_code"))
               .otherwise("valid"))
    return (d.select(outcome.alias("outcome"), "transaction_id")
            .groupBy("outcome")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_distinct("transaction_id").alias("distinct_transactions")))


KNOWN_FIELDS = [
    "transaction_id", "timestamp", "sender_bank_code", "sender_bank_name", "sender_upi_id",
    "merchant_upi_id", "merchant_category_code", "merchant_category_name", "merchant_tier",
    "amount", "currency", "upi_app", "status", "failure_reason", "city", "device_type",
    "is_fraud", "original_index", "fraud_score", "data_source",
]


def unknown_fields_report(messages: DataFrame) -> DataFrame:
    """Top-level body fields outside the transaction schema: deliveries carrying each, first and last seen."""
    d = parse_bodies(deliveries(messages)).filter(F.col("parsed"))
    keys = F.json_object_keys(F.col("body"))
    return (d.select("received_at", F.explode(keys).alias("field_name"))
            .filter(~F.col("field_name").isin(KNOWN_FIELDS))
            .groupBy("field_name")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen")))
