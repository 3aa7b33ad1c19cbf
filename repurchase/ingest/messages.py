"""JSON serialization and parsing of invoice lines, shared by batch and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from repurchase import schemas
from repurchase.functions.times import parse_invoice_time
from repurchase.session import repartition_small_scan
from repurchase.storage import materialize

# JSON token patterns, including the non-standard NaN, Infinity and -Infinity that Python's encoder emits.
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|NaN|-?Infinity"
_OTHER_TOKEN = rf"[{{}}\[\]:, \t\r\n]++|{_STRING}|true|false|null"
_ONLY_TOKENS = rf"\A[ \t\r\n]*+\{{(?:{_OTHER_TOKEN}|{_NUMBER})*+\z"
_NEXT_NUMBER = rf"\G((?:{_OTHER_TOKEN})*+)({_NUMBER})"

# Fast path for nearly all payloads: a complete object with only known keys and correctly typed values.
_TEXT_KEYS = "|".join(
    field.name for field in schemas.PAYLOAD if field.dataType == StringType()
)
_SHORT_INTEGER = "-?(?:0|[1-9][0-9]{0,8})"
_PLAIN_FIELD = (
    rf'"(?:(?:{_TEXT_KEYS})": ?(?:{_STRING}|null)|quantity": ?(?:{_SHORT_INTEGER}|null)'
    rf'|unit_price": ?(?:{_SHORT_INTEGER}(?:\.[0-9]{{1,20}})?|NaN|null))'
)
_PLAIN_PAYLOAD = rf'\A[ \t\r\n]*+\{{(?:{_PLAIN_FIELD}(?:, ?(?=")|(?=\}})))*+[ \t\r\n]*+\}}[ \t\r\n]*+\z'

_END, _ERROR = "_end_of_payload", "_parse_error"
_ALL_STRINGS_SCHEMA = schemas.make_schema(
    **dict.fromkeys([*schemas.PAYLOAD.names, _END, _ERROR], StringType())
)


def encode_payloads(records_df: DataFrame) -> DataFrame:
    """Serialize each record to a binary `payload` column as a UTF-8 JSON object, including null fields."""
    json_text = F.to_json(
        F.struct(*schemas.PAYLOAD.names), {"ignoreNullFields": "false"}
    )
    return records_df.select(json_text.cast("binary").alias("payload"))


def decode_payloads(messages_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the `keep` columns, the decoded payload fields and a `malformed` flag.

    A payload is malformed unless it is exactly one complete JSON object. Malformed payloads decode to all nulls.
    A field of the wrong type becomes null without affecting the other fields.
    """
    json_text = F.col("payload").cast("string")
    fast_path = F.when(
        json_text.rlike(_PLAIN_PAYLOAD), F.from_json(json_text, schemas.PAYLOAD)
    )
    fields = F.when(
        F.is_valid_utf8(json_text), fast_path.otherwise(_decode_json_object(json_text))
    )
    # The generator blocks predicate pushdown. Without it, each downstream filter would parse the payload again.
    decoded_df = messages_df.select(
        *keep, F.inline(F.array(F.struct(fields.alias("fields"))))
    )
    return decoded_df.select(
        *keep, "fields.*", F.col("fields").isNull().alias("malformed")
    )


def parse_messages(messages_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse messages into transaction rows, along with the `keep` columns and a `malformed` flag."""
    return (
        decode_payloads(messages_df, keep)
        .withColumn("invoice_date", parse_invoice_time(F.col("invoice_date")))
        .withColumn("invoice_ts", F.col("invoice_date"))
        .select(*keep, *schemas.TRANSACTION.names, "malformed")
    )


def to_transactions(messages_df: DataFrame) -> DataFrame:
    """Convert each message to a transaction row."""
    return parse_messages(messages_df).drop("malformed")


def materialize_transactions(
    messages_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse stored messages into a scratch table of `keep` and transaction columns, for jobs that read them twice."""
    return materialize(
        parse_messages(repartition_small_scan(messages_df), keep).drop("malformed"),
        "parsed-messages",
    )


def _decode_json_object(json_text: Column) -> Column:
    """Parse arbitrary text into payload fields, or return null unless it is exactly one complete JSON object.

    Spark's parser stops after the first value, reads the string "NaN" as a number and reformats numbers in string
    fields. To work around this, every number is first quoted and prefixed with a sentinel. The sentinel is also
    appended as a last field, which is read only if the final brace closes the first object. The payload's own digest
    serves as the sentinel because the payload cannot contain it.
    """
    sentinel = F.md5(json_text)
    quoted_json = F.regexp_replace(
        json_text, F.lit(_NEXT_NUMBER), F.concat(F.lit('$1"'), sentinel, F.lit('$2"'))
    )
    terminated_json = F.regexp_replace(
        quoted_json,
        F.lit(r"\}[ \t\r\n]*+\z"),
        F.concat(F.lit(f',"{_END}":"'), sentinel, F.lit('"}')),
    )
    string_fields = F.when(
        json_text.rlike(_ONLY_TOKENS),
        F.from_json(
            terminated_json, _ALL_STRINGS_SCHEMA, {"columnNameOfCorruptRecord": _ERROR}
        ),
    )

    def cast_fields(parsed: Column) -> Column:
        def extract_number(name: str) -> Column:
            return F.when(
                parsed[name].startswith(parsed[_END]),
                F.replace(parsed[name], parsed[_END]),
            )

        fields = {
            name: F.replace(parsed[name], parsed[_END])
            for name in schemas.PAYLOAD.names
        }
        fields["quantity"] = extract_number("quantity").try_cast("int")
        fields["unit_price"] = F.when(
            ~parsed.unit_price.endswith("Infinity"),
            extract_number("unit_price").try_cast("double"),
        )
        is_well_formed = (parsed[_END] == sentinel) & parsed[_ERROR].isNull()
        return F.when(
            is_well_formed,
            F.struct(*(value.alias(name) for name, value in fields.items())),
        )

    return F.transform(F.array(string_fields), cast_fields)[0]
