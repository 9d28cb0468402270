"""Synthetic corpus builders and reference implementations shared by the operator tests."""

import re
from collections import defaultdict

from pyspark.sql import functions as F

from tests.support import create_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Syllables of four synthetic languages; the first two are related, and so are the last two.
SYLLABLES = {
    "north": "sk ul grim vor tha ken dra oth",
    "fjord": "sk ul grim vor tha kön drä øy",
    "coast": "la mi sole ria vento bel na cio",
    "isles": "la mi sole ria vento bél ña ção",
}

# Names that the operators use for intermediate or output columns.
CLASHING_COLUMNS = (
    "id doc line site salt key marks version label vector digest node root paths host rank plan "
    "ticket found fingerprint size score copies n_removed n_words n_links token_ids lang_pred"
).split()


def make_documents(spark, rows):
    """Create a multi-partition DataFrame from ``(doc_id, text[, source])`` tuples."""
    return create_dataframe(
        spark, DOCUMENT_SCHEMA, [(*row, "web")[:3] for row in rows]
    ).repartition(3)


def with_clashing_columns(df):
    """Add any missing clashing columns, plus one whose name needs quoting, all set to ``mine``."""
    extra_cols = [
        name for name in [*CLASHING_COLUMNS, "a.b c"] if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(extra_cols, F.lit("mine")))


def assert_passed_through(result_df, *output_cols):
    """Assert that all extra columns other than the operator's ``output_cols`` are unchanged."""
    passthrough_cols = [
        f"`{name}`" for name in [*CLASHING_COLUMNS, "a.b c"] if name not in output_cols
    ]
    assert {
        value for row in result_df.select(passthrough_cols).collect() for value in row
    } == {"mine"}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng, n_words, language="north"):
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def smallest_reachable(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    neighbours, roots = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbours[node]
    return roots
