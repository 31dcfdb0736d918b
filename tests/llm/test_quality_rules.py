"""Quality rules against counts made word by word in Python, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from dimforge.llm.quality_rules import assess_quality
from dimforge.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def found(df, out="quality") -> dict:
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return {r["doc_id"]: tuple(r[out][n] for n in names) for r in df.collect()}


def test_counts_match_on_odd_texts(spark):
    texts = [None, "", " \t\n", "a", "a b c d e", "a b c d e a b c d e", "x " * 30, "one\ntwo\none\n \n \n", "é ü   b\x0bc",
             "a b c d e f a b c d e g b c d e f", "# $5 <b>|</b>\n" * 3, "long " * 20_000, "y" * 50_000]
    rows = [(i, t, "en", "clash") for i, t in enumerate(texts)] + [(0, None, None, None), (1, "", "xx", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality string")
    assert found(assess_quality(docs)) == {i: counts(t) for i, t in enumerate(texts)}
    kept = assess_quality(docs, out="verdict")
    assert kept.columns == ["doc_id", "text", "lang", "quality", "verdict"]
    assert kept.count() == len(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert assess_quality(docs).count() == 0


def test_counts_match_on_documents(spark, small):
    docs = read_table(spark, small, "documents")
    expected = {r["doc_id"]: counts(r["text"]) for r in docs.collect()}
    assert found(assess_quality(docs)) == expected


def test_rejects_junk_and_keeps_prose(spark, small):
    labels = read_table(spark, small, "labels").select("doc_id", "quality")
    judged = assess_quality(read_table(spark, small, "documents"), out="rules").join(labels, "doc_id")
    rows = judged.where("not rules.base_failed").select("quality", "rules.kept").collect()
    good = [r["kept"] for r in rows if r["quality"] == 1]
    assert sum(good) >= 0.98 * len(good)
    symbols = spark.createDataFrame([(-1, " ".join(f"w{i}*** x{i}&&&" for i in range(80)), "en")],
                                    "doc_id long, text string, lang string")
    both = read_table(spark, small, "documents").select("doc_id", "text", "lang").union(symbols)
    assert not assess_quality(both, out="rules").where("doc_id = -1").first()["rules"]["kept"]


def test_languages_without_spaces_have_their_own_reference(spark):
    """Made-up texts: many in Cyrillic words, some in long runs of Chinese characters, few of a third language."""
    rng = random.Random(5)
    run = lambda first, n: "".join(chr(first + rng.randrange(32)) for _ in range(n))
    spaced = lambda: " ".join(f"{run(0x410, 1)}{run(0x430, 5)} " + " ".join(run(0x430, 6) for _ in range(8)) + "," for _ in range(20))
    unspaced = lambda: " ".join(run(0x4E00, 60) for _ in range(12))
    rows = [(i, spaced(), "ru") for i in range(200)] + [(1000 + i, unspaced(), "zh") for i in range(20)]
    rows += [(2000, unspaced(), "ja"), (3000, " ".join(f"{run(0x4E00, 3)}***&&&" for _ in range(80)), "zh")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in assess_quality(docs).where("not quality.kept").collect()] == [3000]
