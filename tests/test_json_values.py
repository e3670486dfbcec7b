"""Tests that type tagging distinguishes JSON values that would be identical when parsed as strings."""

import json
from itertools import product

from pyspark.sql.functions import col, from_json
from pyspark.sql.types import StringType

from recordsync.functions.json_values import (
    tag_json,
    cast_tagged_value,
    untag_json,
    infer_value_type,
)
from tests.helpers import make_df, collect_tuples

STRING_FRAGMENTS = [
    "",
    ":",
    "{",
    "[",
    "1",
    "-2.50",
    "true",
    "false",
    "null",
    '"',
    "\\",
    " ",
    ",",
    "é",
    "😀",
]
TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    int: "bigint",
    float: "double",
    list: "array",
    dict: "struct",
}


def test_tagging_preserves_value_type_and_content(spark):
    strings = sorted(
        {"".join(fragments) for fragments in product(STRING_FRAGMENTS, repeat=3)}
    )
    values = [
        *strings,
        True,
        False,
        12,
        -2.5,
        *([text, 1, {text: text}] for text in strings),
        {"1:": 1, ":": ":"},
    ]
    json_strings = sorted(
        {
            json.dumps({"v": value}, ensure_ascii=ensure_ascii)
            for value in values
            for ensure_ascii in (True, False)
        }
    )
    json_strings += [
        '{"v" : "' + "".join(f"\\u{ord(c):04x}" for c in text) + '"}'
        for text in (":x", "1:", "true", "{}")
    ]
    tagged_df = make_df(
        spark, [(text,) for text in json_strings], "text string"
    ).withColumn("marked", tag_json(col("text")))
    tagged_value = from_json("marked", "v string")["v"]
    result_df = tagged_df.select(
        "text",
        untag_json(col("marked")).alias("restored"),
        infer_value_type(tagged_value).alias("kind"),
        cast_tagged_value(tagged_value, StringType()).alias("content"),
    )
    for text, restored, inferred_type, content in collect_tuples(result_df):
        value = json.loads(text)["v"]
        assert (restored, inferred_type) == (text, TYPE_NAMES[type(value)])
        assert (content if inferred_type == "string" else json.loads(content)) == value
