import random
from collections import Counter
from contextlib import nullcontext

import pytest

from leadloom.llm import definitions, queries
from leadloom.llm.line_dedup import remove_boilerplate_lines
from tests.llm.support import run_sql, without_broadcasts
from tests.support import assert_same_rows, get_executed_plan, table, collect_sorted

DOCS_SCHEMA = "doc_id long, host string, text string, line string, n_removed string"


def reference_line_dedup(pages, max_ratio, min_pages, max_loss):
    def find_frequent_lines(texts, total_pages):
        counts = Counter(
            line
            for text in texts
            for line in {line.strip() for line in text.split("\n")} - {""}
        )
        return {
            line
            for line, count in counts.items()
            if count >= min_pages and count / total_pages > max_ratio
        }

    def get_removed_fraction(text, lines):
        return sum(
            len(line) + 1 for line in text.split("\n") if line.strip() in lines
        ) / (len(text) + 1)

    for doc_id, host, text in pages:
        host_texts = {
            page_text for _, page_host, page_text in pages if page_host == host
        }
        candidates = find_frequent_lines(host_texts, len(host_texts))
        boilerplate = find_frequent_lines(
            [
                page_text
                for page_text in host_texts
                if get_removed_fraction(page_text, candidates) <= max_loss
            ],
            len(host_texts),
        )
        yield doc_id, "\n".join(
            line for line in text.split("\n") if line.strip() not in boilerplate
        )


@pytest.mark.parametrize("max_loss", [1.0, 0.6])
def test_matches_reference_implementation_on_random_pages(spark, max_loss):
    rng = random.Random(0)

    def make_line():
        return rng.choice(["", " "]) + "x" * int(rng.expovariate(0.12))

    texts = [
        "\n".join(make_line() for _ in range(rng.randint(1, 6))) for _ in range(120)
    ]
    pages = [
        (doc_id, rng.choice(["hot", "hot", "hot", "small", None]), rng.choice(texts))
        for doc_id in range(200)
    ]
    cleaned = remove_boilerplate_lines(
        table(spark, DOCS_SCHEMA, pages + pages[:9]), "host", 0.15, 3, max_loss
    )
    assert collect_sorted(cleaned, "doc_id", "text") == sorted(
        reference_line_dedup(pages + pages[:9], 0.15, 3, max_loss)
    )


def test_query_matches_reference_sql(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    cleaned = queries.texts_without_boilerplate(spark, folder)
    assert "Python" not in get_executed_plan(cleaned)
    assert cleaned.filter("n_removed > 0").count() > 50
    assert_same_rows(cleaned, run_sql(definitions.TEXTS_WITHOUT_BOILERPLATE, folder))


@pytest.mark.parametrize("joins", [nullcontext, without_broadcasts])
def test_removes_line_only_from_hosts_where_it_exceeds_max_ratio(spark, joins):
    pages = [
        (1, "a", "menu\nhalf\none\n\nmenu", "half\none\n"),
        (2, "a", " menu\r\nhalf\ntwo", "half\ntwo"),
        (3, "a", "menu", ""),
        (4, "a", "own\nown\nown", "own\nown\nown"),
        (5, "b", "menu\nalone", "menu\nalone"),
        (6, None, "x\nsix", "six"),
        (7, None, "x\nseven", "seven"),
    ]
    with joins():
        cleaned = remove_boilerplate_lines(
            table(spark, DOCS_SCHEMA, pages), "host", max_ratio=0.5, min_pages=2
        )
    assert collect_sorted(cleaned, "doc_id", "text") == [
        (page[0], page[3]) for page in pages
    ]


def test_duplicate_pages_do_not_affect_boilerplate_detection(spark):
    texts = ["menu\nthe article"] * 200 + [f"menu\nstory {i}\nfooter" for i in range(5)]
    docs = table(
        spark,
        DOCS_SCHEMA,
        [(doc_id, "a", text, None, None) for doc_id, text in enumerate(texts)],
    )
    expected = ["the article"] * 200 + [f"story {i}" for i in range(5)]
    assert collect_sorted(
        remove_boilerplate_lines(docs, "host"), "doc_id", "text"
    ) == list(enumerate(expected))


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(map(str, range(50_000)))
    rows = [
        (1, "a", None),
        (2, "a", ""),
        *[(3, "a", "same")] * 3,
        (4, "b", long_text + "\nend"),
        (5, "b", long_text),
    ]
    docs = table(spark, DOCS_SCHEMA, [(*row, "mine", "lost") for row in rows])
    cleaned = remove_boilerplate_lines(docs, "host", max_ratio=0.3, min_pages=2)
    assert collect_sorted(
        cleaned, "doc_id", "text", "line", "n_lines", "n_removed"
    ) == [
        (1, None, "mine", 0, 0),
        (2, "", "mine", 0, 0),
        *[(3, "same", "mine", 1, 0)] * 3,
        (4, "end", "mine", 50_001, 50_000),
        (5, "", "mine", 50_000, 50_000),
    ]
    assert remove_boilerplate_lines(table(spark, DOCS_SCHEMA, []), "host").count() == 0
