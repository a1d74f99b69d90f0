"""Reading the JSON payloads of a run.

A payload is parsed once into a map of its top-level keys, each value kept as raw JSON text
(strings unquoted, nested objects as their JSON). That keeps the two distinctions extraction
depends on: an absent key versus a key holding null, and ``{}`` versus an object whose keys are
unknown. Text that is not a JSON object (arrays, scalars, broken or truncated JSON) parses to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runledger import config

TOP_LEVEL = "map<string,string>"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Key of the object that follows a payload where it is parsed.
END = "_end"
NUMBER = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_value(payload: Column | str, kind: str) -> Column:
    """A text parsed as one value of ``kind``, which has a member END; null if it is anything else.

    Spark ignores what follows a complete value. So the payload is parsed as the first of two array
    elements, and the second, which holds the payload's own hash, must be the next one.
    """
    text = _col(payload)
    mark = F.xxhash64(text).cast("string")
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{END}":"'), mark, F.lit('"}]')), f"array<{kind}>", STRICT)
    # The filter keeps Spark from parsing once for the test and again for the value.
    closed = F.filter(F.array(pair), lambda p: F.get(p, F.lit(1))[END] == mark)
    return F.get(F.get(closed, F.lit(0)), F.lit(0))


def top_level(payload: Column | str) -> Column:
    """Map of top-level key to raw value text; null unless the text is a JSON object."""
    return whole_value(payload, TOP_LEVEL)


def parsed_inputs(inputs: Column | str, fields: tuple[str, ...] = ()) -> Column:
    """``ticket_id``, ``ticket`` and ``fields`` as variants, which keep text and numbers apart."""
    more = "".join(f", `{name}` variant" for name in fields)
    return whole_value(inputs, f"struct<ticket_id variant, ticket variant{more}, {END} string>")


def as_text(raw: Column) -> Column:
    """The text that a variant holds; null for any other value."""
    return F.when(F.schema_of_variant(raw) == "STRING", F.try_variant_get(raw, "$", "string"))


def is_json(text: Column | str) -> Column:
    """The text is one complete JSON value of any kind; null for null."""
    mark = F.xxhash64(_col(text)).cast("string")
    pair = F.from_json(F.concat(F.lit("["), _col(text), F.lit(',"'), mark, F.lit('"]')), "array<variant>", STRICT)
    return F.when(_col(text).isNotNull(), F.coalesce(F.try_variant_get(F.get(pair, F.lit(1)), "$", "string") == mark, F.lit(False)))


def is_object_with_keys(parsed: Column) -> Column:
    """True when a parsed payload is an object with at least one key; never null."""
    return F.coalesce(F.size(parsed) > 0, F.lit(False))


def has_outputs(outputs: Column | str) -> Column:
    """The evaluator produced something: outputs is a JSON object with at least one key."""
    return is_object_with_keys(top_level(outputs))


def as_ticket_id(raw: Column) -> Column:
    """A ticket id (a variant) counts only as a JSON integer or as text of digits."""
    text = F.try_variant_get(raw, "$", "string")
    kind = F.schema_of_variant(raw)
    return F.when((kind == "BIGINT") | ((kind == "STRING") & text.rlike(r"\A[0-9]+\z")), text.try_cast("bigint"))


def as_score(raw: Column) -> Column:
    """A number, or text holding a finite number; anything else is null."""
    value = F.when(raw.rlike(NUMBER), raw.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)


def ticket_fields(inputs: Column) -> tuple[Column, Column]:
    """(ticket_id, ticket_type) from parsed inputs.

    A present ``ticket_id`` key wins, even when it holds null, and then the type stays null.
    Otherwise, when ``ticket`` is an object, its ``id`` and ``type``.
    """
    top_id, ticket = inputs["ticket_id"], inputs["ticket"]
    nested_id = F.try_variant_get(ticket, "$.id", "variant")
    ticket_id = as_ticket_id(F.coalesce(top_id, nested_id))
    return ticket_id, F.when(top_id.isNull(), F.try_variant_get(ticket, "$.type", "string"))


def verdict_fields(outputs_map: Column) -> tuple[Column, Column, Column]:
    """(quality, comment, score) from parsed outputs; each is null when its key is absent.

    Quality aliases are rewritten to their canonical label; the score's range is not checked.
    """
    return (
        normalize_quality(outputs_map["quality"]),
        outputs_map["comment"],
        as_score(outputs_map["score"]),
    )


def normalize_quality(quality: Column) -> Column:
    """Rewrite alias labels (exact text) to their canonical label; all else passes through."""
    out = quality
    for alias, canonical in config.QUALITY_ALIASES.items():
        out = F.when(out == alias, F.lit(canonical)).otherwise(out)
    return out


def experiment_text(metadata_map: Column) -> Column:
    """The experiment name as text; a number keeps its digits, an empty string is kept."""
    return metadata_map["experiment"]


def shape(payload: Column | str) -> Column:
    """Shape of a payload for drift profiling.

    ``null`` for SQL null, ``invalid`` for text that is not JSON, ``array``, ``scalar`` (string,
    number, boolean or JSON null), or for an object its top-level keys sorted and joined by ``,``.
    """
    c = _col(payload)
    keys = F.map_keys(top_level(c))
    parsed = F.try_parse_json(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(keys.isNotNull(), F.array_join(F.array_sort(F.array_distinct(keys)), ","))
        .when(parsed.isNull(), F.lit("invalid"))
        .when(F.schema_of_variant(parsed).startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("scalar"))
    )
