"""All documents here, the damaged ones included, are made up for the tests."""

import random
from xml.etree import ElementTree

from pyspark.sql import functions as F

from starmart.functions.xml import (
    extract_attribute_values,
    extract_child_text,
    register_child_text,
)
from tests.support import evaluate_column_function

RATING_CASES = {
    "<r><rating>5</rating><rating>6</rating></r>": "5",
    '<?xml version="1.0"?>\n<r a="1">\n <rating of="5"> 4 </rating>\n</r>\n': " 4 ",
    "<r><rating>&#52;<!-- no --><![CDATA[<]]>&amp;<b>9</b>9</rating></r>": "4<&",
    "<r><ratings>1</ratings><!-- <rating>2</rating> --><rating>3</rating></r>": "3",
    "<rating><rating>2</rating></rating>": "2",
    f"<r>{'<a>x</a>' * 20_000}<rating>1</rating></r>": "1",
    "<r><rating></rating><rating>6</rating></r>": None,
    "<r><a><rating>9</rating></a></r>": None,
    "<rating>5</rating>": None,
    '<r xmlns="urn:x"><rating>5</rating></r>': None,
    "<r><Rating>5</Rating></r>": None,
    "<r><rating>5</rating></r>junk": None,
    "<r><rating>5</rating><a>\x01</a></r>": None,
    '<!DOCTYPE r [<!ENTITY e SYSTEM "file:///nowhere">]><r><rating>&e;</rating></r>': None,
    "<r><rating>5</rating>": None,
    "": None,
    None: None,
}


def rating(document):
    return extract_child_text(document, "rating")


def id_and_os(line):
    return extract_attribute_values(line, "log", ["id", "os"])


def mutate_text(text, num_variants=3_000):
    """Yield variants of ``text`` with a few characters replaced, inserted or deleted."""
    rng = random.Random(7)
    fragments = [
        *"<>/&;=\"' \t\r\n:x1é-]?",
        "",
        "\x00",
        "\ufffe",
        "\U0001f3ac",
        "&lt;",
        ' a="b"',
    ]
    for _ in range(num_variants):
        mutated = text
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(mutated) + 1)
            mutated = (
                mutated[:pos]
                + rng.choice(fragments)
                + mutated[pos + rng.randint(0, 1) :]
            )
        yield mutated


def parse_root(document):
    try:
        return ElementTree.fromstring(document)
    except ElementTree.ParseError:
        return ElementTree.Element("malformed")


def test_extracts_text_of_first_matching_direct_child(spark):
    assert evaluate_column_function(spark, rating, RATING_CASES) == list(
        RATING_CASES.values()
    )


def test_registered_sql_function_matches_column_function(spark):
    register_child_text(spark, "rating_of", "rating")
    assert evaluate_column_function(
        spark, lambda _: F.expr("rating_of(value)"), RATING_CASES
    ) == list(RATING_CASES.values())


def test_child_text_matches_elementtree_on_fuzzed_documents(spark):
    documents = list(
        mutate_text('<e k="v"><t>Some title</t> <rating of="5">4 stars</rating></e>')
    )
    expected = [
        parse_root(document).findtext("rating") or None for document in documents
    ]
    assert evaluate_column_function(spark, rating, documents) == expected


def test_extracts_attributes_regardless_of_order_and_syntax(spark):
    cases = {
        '  <log id="1" os="a b"/> ': ("1", "a b"),
        "<log os='&lt;&#233;' extra='x' id=''></log>": ("", "<é"),
        '<log os="$1\\"/>': (None, "$1\\"),
        "<log/>": (None, None),
        '<log xmlns="urn:x" app:v="1" id="1"/>': ("1", None),
        '<log id="1" id="2"/>': (),
        '<log id="1"/><log id="2"/>': (),
        '<log id="a & b"/>': (),
        '<logs id="1"/>': (),
        '<log id="1"': (),
        "": (),
    }
    assert evaluate_column_function(spark, id_and_os, cases) == list(cases.values())


def test_attribute_values_match_elementtree_on_fuzzed_lines(spark):
    lines = list(mutate_text(' <log id="12345" os="Some system"/>'))
    # ElementTree treats a colon as a namespace separator, so substitute a letter no line contains.
    roots = (parse_root(line.replace(":", "Q")) for line in lines)
    attributes = (
        (root.get("id"), root.get("os")) if root.tag == "log" else () for root in roots
    )
    expected = [
        tuple(value and value.replace("Q", ":") for value in values)
        for values in attributes
    ]
    assert evaluate_column_function(spark, id_and_os, lines) == expected
