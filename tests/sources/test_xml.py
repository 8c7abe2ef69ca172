import random
from xml.dom import expatbuilder
from xml.parsers.expat import ExpatError

import pytest

from starmart.sources.xml import read_xml_attributes
from tests.support import assert_rows_equal, force_small_splits, write_files

XML_FRAGMENTS = [
    *['<log id="{}"/>', "<log\n  id='{}' a='/>'></log>\n"] * 4,
    *[
        '<log id="{}--"/>',
        '<log id="{}"><log id="inner"/></log>',
        '<b><log id="&#233;{}"/></b>',
    ],
    *[
        '<!-- <log id="{}"/><log/><log/> -->',
        '<![CDATA[<log id="{}"/><log/>]]>',
        "<login/>",
    ],
]


def generate_fuzz_documents():
    """Yield fixed edge cases, then random XML documents, half of them deliberately corrupted."""
    rng = random.Random(1)
    yield from ['<log id="root"/>', '<log id="1"/><log id="2"/>']
    yield "<a><!--<log a='--'/><log/>--></a>"
    for index in range(40):
        fragments = (
            fragment.format(n)
            for n, fragment in enumerate(rng.choices(XML_FRAGMENTS, k=12))
        )
        document = f"<logs>{''.join(fragments)}</logs>"
        offset = rng.randrange(len(document))
        corrupt_suffix = rng.choice(
            [document[offset + 1 :], f"<!--{document[offset:]}", ""]
        )
        yield document[:offset] + corrupt_suffix if index % 2 else document


@pytest.mark.parametrize("split_bytes", [61, 1 << 27])
def test_read_xml_attributes_matches_whole_file_parse_for_any_split_size(
    spark, tmp_path, split_bytes
):
    documents = {
        f"file {index}": text for index, text in enumerate(generate_fuzz_documents())
    }
    expected_ids, expected_validity = [], []
    for name, document in documents.items():
        try:
            logs = expatbuilder.parseString(
                document, namespaces=False
            ).getElementsByTagName("log")
        except ExpatError:
            logs = None
        expected_ids += [
            (name, (dict(log.attributes.items()).get("id"),)) for log in logs or ()
        ]
        expected_validity.append((name, logs is not None))
    raw_dir = write_files(
        tmp_path, {name: [document] for name, document in documents.items()}
    )
    with force_small_splits(spark, split_bytes):
        elements, files = read_xml_attributes(spark, raw_dir, "log", ["id"])
    assert_rows_equal(elements, expected_ids)
    assert_rows_equal(files.selectExpr("file_name", "fault IS NULL"), expected_validity)
