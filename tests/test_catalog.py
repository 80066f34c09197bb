import re
from pathlib import Path

from touchline.catalog import QUERIES


def test_documented_queries_match_catalog():
    docs_text = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)`", docs_text, re.MULTILINE)) == sorted(
        QUERIES
    )
