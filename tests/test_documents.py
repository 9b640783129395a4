"""Test provider document parsing. The response bodies are synthetic, and many are intentionally malformed."""

import json
from collections import Counter
from collections.abc import Iterator

from hypothesis import given
from hypothesis import strategies as st
from quotemill.ingest.profile import schema_profile
from tests.builders import answer, day, table
from tests.comparing import assert_rows_equal


def make_price_json(price_literal: str) -> str:
    return (
        '{"id": "a", "market_data": {"current_price": {"usd": ' + price_literal + "}}}"
    )


# Maps each response body to its expected (name, price).
VALID_BODIES = {
    make_price_json("100"): (None, 100.0),
    make_price_json('"2.5"'): (None, 2.5),
    make_price_json("-1.5E-12"): (None, -1.5e-12),
    make_price_json("1" + "0" * 40): (None, 1e40),
    make_price_json("0.1234567890123456789"): (None, 0.1234567890123456789),
    **{
        make_price_json(invalid_price): (None, None)
        for invalid_price in (
            '"NaN"',
            '" 1"',
            '"1d"',
            '""',
            "true",
            "[1]",
            "{}",
            "1e999",
        )
    },
    '{"id": "a"}': (None, None),
    '{"id": "a", "market_data": null, "name": "kept"}': ("kept", None),
    '{"id": "a", "market_data": [1], "name": 7}': (None, None),
    '{"id": "a", "name": "q\\"\\u00e9\\n\\ud83d\\ude00"}': ('q"é\n😀', None),
    '\r\n {\t"name" : " x ",\n"ID": 1, "id" : "a" } ': (" x ", None),
    '{"id": 1, "id": "a", "name": "old", "name": "new"}': ("new", None),
    make_price_json("1")[:-1] + ', "market_data": {}}': (None, None),
    json.dumps({"about": "x" * 200_000, "id": "a", "name": "at the end"}): (
        "at the end",
        None,
    ),
}
INVALID_BODIES = {
    None: "empty",
    " \t\r\n": "empty",
    "\N{NO-BREAK SPACE}": "malformed",
    "<html>Bad Gateway</html>": "malformed",
    '{"id": "a"': "malformed",
    '{"id": "a",}': "malformed",
    "{'id': 'a'}": "malformed",
    '{"id": "a"} trailing': "malformed",
    '{"id": "a"}{"id": "a"}': "malformed",
    '{"id": "a"}, 1': "malformed",
    '{"id": "a"}]': "malformed",
    '{"id": "line\nbreak"}': "malformed",
    make_price_json("NaN"): "malformed",
    make_price_json("01"): "malformed",
    '[{"id": "a"}]': "malformed",
    "null": "malformed",
    '{"error": "coin not found"}': "no_id",
    '{"id": 7}': "no_id",
    '{"id": "a", "id": null}': "no_id",
    '{"data": {"id": "a"}}': "no_id",
}

KEYS = st.sampled_from(["id", "Id", "a", "b", "a__b", "", "x.y", "`", "é", "(1,2)"])
SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | KEYS
)
VALUES = st.recursive(
    SCALARS,
    lambda inner: st.lists(inner, max_size=2) | st.dictionaries(KEYS, inner),
    max_leaves=12,
)


def make_responses_df(spark, bodies):
    return table(
        spark,
        "price_responses",
        [
            answer(response_id, "a", day(1), body)
            for response_id, body in enumerate(bodies)
        ],
    )


def iter_leaf_fields(
    value: object, path: tuple[str, ...] = ()
) -> Iterator[tuple[str, str]]:
    if isinstance(value, dict):
        for key, child in value.items():
            yield from iter_leaf_fields(child, (*path, key))
    else:
        type_names = {str: "string", bool: "boolean", list: "array", type(None): "null"}
        yield "__".join(path), type_names.get(type(value), "number")


@given(st.lists(st.dictionaries(KEYS, VALUES), min_size=30, max_size=40))
def test_schema_profile_matches_recursive_traversal(spark, documents):
    expected = Counter(
        leaf for document in documents for leaf in set(iter_leaf_fields(document))
    )
    profile = schema_profile(make_responses_df(spark, map(json.dumps, documents)))
    assert_rows_equal(
        profile.drop("is_loaded"), [(*leaf, n) for leaf, n in expected.items()]
    )


def test_schema_profile_handles_deeply_nested_objects(spark):
    body = '{"id": "a", "k": ' + '{"k": ' * 10 + "1" + "}" * 11
    expected = [("id", "string", 1, True), ("__".join("k" * 11), "number", 1, False)]
    assert_rows_equal(schema_profile(make_responses_df(spark, [body])), expected)
