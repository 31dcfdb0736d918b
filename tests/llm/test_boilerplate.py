"""Boilerplate removal on small made-up sites."""

from __future__ import annotations

from dimforge.llm.boilerplate import remove_boilerplate

SCHEMA = "doc_id long, text string, source string, lines string"


def test_drops_lines_by_share_of_site(spark):
    rows = [(i, f"Menu\nown line {i}\n\n{'often' if i < 4 else 'rare'}\nMenu", "a", None) for i in range(40)]
    rows += [(100 + i, f"Menu\nother {i}", "b" if i else None, None) for i in range(3)]
    rows += [(200 + i, "copied page\nwith Menu", "a", None) for i in range(30)]
    rows += [(300, None, "a", None), (301, "", None, None), (302, "Menu", "a", "x")]
    got = {r["doc_id"]: r for r in remove_boilerplate(spark.createDataFrame(rows, SCHEMA), max_share=0.2).collect()}
    assert len(got) == len(rows)
    assert got[0]["text"] == "own line 0\n\noften" and got[0]["boilerplate"] == (5, 2)
    assert got[9]["text"] == "own line 9\n"  # "rare" stands on most pages
    assert got[101]["text"] == "Menu\nother 1"  # too few pages
    assert got[200]["text"] == "copied page\nwith Menu"  # copies count as one page
    assert got[300]["text"] is None and got[300]["boilerplate"] == (0, 0)
    assert got[301]["text"] == "" and got[302]["text"] == ""


def test_near_copies_count_as_one_page(spark):
    """Made-up pages: near copies of one text, each with a line of its own, among others that share a menu."""
    story = [" ".join(f"w{k}x{i}" for i in range(40)) for k in range(6)]
    rows = [(i, "\n".join(["Menu", *story, f"copy number {i}"]), "a", None) for i in range(30)]
    rows += [(100 + i, f"Menu\n{' '.join(f'p{i}x{k}' for k in range(30))}", "a", None) for i in range(30)]
    got = {r["doc_id"]: r["text"] for r in remove_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: text.removeprefix("Menu\n") for i, text, *_ in rows}


def test_headers_and_footers_of_a_part_of_a_site(spark):
    """Made-up pages in 50 sections, each with its own first and last line; a quoted sentence stands on four pages."""
    own = lambda i: " ".join(f"p{i}x{k}" for k in range(30)) + ("\nquoted" if i < 4 else "")
    rows = [(i, f"Section {i % 50}\n{own(i)}\nFooter {i % 50}", "a", None) for i in range(1000)]
    got = {r["doc_id"]: r["text"] for r in remove_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: own(i) for i in range(1000)}


def test_odd_tables(spark):
    assert remove_boilerplate(spark.createDataFrame([], SCHEMA)).count() == 0
    clash = spark.createDataFrame([(1, "a", "b", "c")], "doc_id long, text string, source string, boilerplate string")
    assert remove_boilerplate(clash).columns == ["doc_id", "text", "source", "boilerplate"]
