"""Source divergence, the Merkle manifest and main text extraction against plain Python versions.

All texts and pages are made up for these tests.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from featurelab.llm import divergence, main_text, manifest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _made_up(rows: int) -> list[tuple]:
    rng = random.Random(5)
    words = ["la", "Ärger", "don't", "x1y", "ÉTÉ", "été", "漢字", "the", "THE", "of", "rare", "𝒳"]
    texts = [" ".join(rng.choice(words[: rng.randint(2, 12)]) for _ in range(rng.randint(0, 60))) for _ in range(rows)]
    texts[:4] = [None, "", "123 ... 4", "lonely"]
    return [(k, t, rng.choice(["en", "en", "en", "de", None, ""]), rng.choice(["a", "b", "é", None]),
             rng.choice([None, k])) for k, t in enumerate(texts)]


def _divergence(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    counts, docs = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        counts[lang or ""][source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang, sources in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        of, whole = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for source, p in of.items():
            pairs = [(o, sum((p[t] - q[t]) ** 2 // q[t] for t in kept)) for o, q in of.items() if o != source]
            terms = [(t, (p[t] - whole[t]) ** 2 // whole[t]) for t in kept if sources[source][t] and p[t] > whole[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out.update((lang, source, part, item, value, k + 1) for k, (item, value) in enumerate(found[:most]))
    return out


@pytest.mark.parametrize("terms_at_once", [2_000_000, 8])
def test_divergence_equals_plain_counts(spark, terms_at_once):
    rows = _made_up(120)
    docs = spark.createDataFrame(rows, COLUMNS).withColumns({"n": F.lit(1), "term": F.lit("clash"), "place": F.lit(2)})
    got = divergence.source_divergence(docs, top=4, terms_at_once=terms_at_once).collect()
    assert {tuple(r) for r in got} == _divergence(rows, 3, 4)
    assert len(got) == len({tuple(r) for r in got})


def test_divergence_without_terms_or_documents(spark):
    few = [(1, "one", "en", "a", 1), (2, None, "en", "b", 1)]
    got = divergence.source_divergence(spark.createDataFrame(few, COLUMNS)).collect()
    assert {tuple(r) for r in got} == {("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)}
    assert divergence.source_divergence(spark.createDataFrame([], COLUMNS)).count() == 0


def test_terms_of_many_texts_are_gathered_by_source(spark):
    rows = [(k, "one two two " + "three " * (k % 2), "en", "ab"[k % 2], 1) for k in range(200)]
    found = divergence.with_terms(spark.createDataFrame(rows, COLUMNS).coalesce(1)).collect()
    counts = Counter()
    for r in found:
        if not r["layer"]:
            counts.update({(r["source"], t): r["times"] for t in r["terms"]})
    assert counts == {("a", "one"): 100, ("a", "two"): 200, ("b", "one"): 100, ("b", "two"): 200, ("b", "three"): 100}
    assert Counter(t for r in found if r["layer"] for t in r["terms"]) == {"one": 3, "two": 3, "three": 3}
    assert sum(len(r["terms"]) for r in found) < 30


def test_layout_puts_half_height_subtrees_together():
    places = manifest.layout(3)  # a tree of height 3: the upper half has height 1, four subtrees of height 1 follow
    assert places[3] == [0] and places[2] == [1, 2]
    assert places[1] == [3, 6, 9, 12] and places[0] == [4, 5, 7, 8, 10, 11, 13, 14]
    for height in range(11):
        assert sorted(at for row in manifest.layout(height) for at in row) == list(range(2 ** (height + 1) - 1))


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _tree(leaves: list[str]) -> tuple[str, list[list]]:
    """The root and, for each leaf, its siblings as (stands left, digest) or None."""
    proofs, at, row = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(row) > 1:
        for proof, k in zip(proofs, at, strict=True):
            proof.append((k % 2 == 1, row[k ^ 1]) if k ^ 1 < len(row) else None)
        row, at = [_hash(*row[k: k + 2]) for k in range(0, len(row), 2)], [k // 2 for k in at]
    return row[0], proofs


@pytest.mark.parametrize("n_rows", [90, 5_000])
def test_manifest_equals_a_tree_in_memory(spark, tmp_path, n_rows):
    rows = _made_up(n_rows)  # some trees of the larger table need two levels of blocks
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: tuple(r)[1:] for r in manifest.document_manifest(spark, str(tmp_path)).collect()}

    def leaf(doc_id, text, lang, source, n_chars):
        values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
        return _hash(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])

    parts = defaultdict(list)
    for r in rows:
        parts[r[2]].append(r)
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = [_tree([leaf(*r) for r in parts[p]]) for p in names]
    root, above = _tree([t[0] for t in trees])
    assert len(got) == len(rows)
    for name, (subroot, proofs), upper in zip(names, trees, above, strict=True):
        for r, proof in zip(parts[name], proofs, strict=True):
            changed = r[4] is not None and zlib.crc32(str(r[0]).encode()) % 7 == 0
            folded = leaf(*r[:4], r[4] + 1 if changed else r[4])
            for step in proof + upper:
                folded = _hash(folded) if step is None else _hash(step[1], folded) if step[0] else _hash(folded, step[1])
            siblings = _hash(*[step[1] for step in proof + upper if step])
            assert got[r[0]] == (leaf(*r), subroot, root, siblings, folded, not changed)


def test_manifest_of_repeated_rows_and_of_none(spark):
    one = spark.createDataFrame([(1, "a", None, "s", 1)] * 3 + [(None, "a", None, "s", 1)], COLUMNS)
    digest = manifest.row_digest(*[F.col(c) for c in one.columns])
    found = manifest.audit(one, "lang", "doc_id", digest, digest).collect()
    assert len(found) == 4 and all(r["verified"] for r in found) and len({r["proof_sha256"] for r in found}) >= 2
    assert manifest.audit(one.where("false"), "lang", "doc_id", digest, digest).count() == 0


_PAGE = """<!DOCTYPE html><html><head><title>T{n}</title><style>p{{}}</style><script>var t="<p>x</p>";</script></head>
<body class="has-sidebar"><header><a href="/">Site</a></header><nav><ul><li><a>Home</a><li>About</ul></nav>
<div class="sidebar-layout"><main><h1>Title&nbsp;{n} &amp;amp; more</h1><p>First <b>bold {n}<br>line
 here<p>Second &lt;p&gt; {n}<ul><li>one {n}<li>two</ul><!-- <p>hidden</p> -->
<div class="x7">Read this in our shop every day.</div><form><p>Your mail {n}</form></main>
<aside>Most read {n}</aside></div><section id="comments"><article><p>I agree {n}</p></article></section>
<div class="cookie-banner">We use cookies.</div><footer>&copy; {n}"""


def test_main_text_leaves_parts_of_the_site_out(spark):
    rows = [(n, f"https://www.Example.com:80/{n}", _PAGE.format(n=n)) for n in range(6)]
    rows += [(10, None, "<p>no host</p>tail"), (11, "https://other.example/", None), (12, "", ""), (13, "x", "plain &eacute; <")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumns(
        {"host": F.lit("clash"), "text": F.lit("old")})
    got = {r["page_id"]: r for r in main_text.extract_main_text(pages).collect()}
    for n in range(6):
        assert got[n]["text"].split("\n\n")[:5] == [
            f"Title {n} &amp; more", f"First bold {n} line here", f"Second <p> {n}", f"one {n}", "two"][:5]
        assert len(got[n]["text"].split("\n\n")) <= 6 and got[n]["n_chars"] == len(got[n]["text"])
    assert [got[n]["text"] for n in (10, 11, 12, 13)] == ["no host\n\ntail", "", "", "plain é <"]
    assert got[0]["host"] == "clash"
    assert main_text.extract_main_text(pages.where("false")).count() == 0


def test_unnamed_parts_that_a_site_repeats_go(spark):
    frame = "<div class=a7>The same words on all pages</div><div class=b>Own words {n} of this page</div><div>{m}</div>"
    rows = [(n, f"http://site.example/{n}", frame.format(n=n, m="One of two lines" if n % 2 else "Two")) for n in range(40)]
    rows += [(n, f"http://copies.example/{n}", "<article><p>Same article</article>") for n in range(40, 50)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    for r in got:
        assert r["text"] == (f"Own words {r['page_id']} of this page" if r["page_id"] < 40 else "Same article")


def test_long_and_broken_pages_are_read(spark):
    deep = "<div>" * 30_000 + "core" + "</div>" * 10
    for html, blocks in ((deep, ["core"]), ("<p>" * 50_000 + "x", ["x"]), ('<a "' * 50_001 + "y", None), ("<!--" + "z" * 99, [])):
        page = main_text.read_page(html)
        assert blocks is None or [t for _, t in page.blocks] == blocks
        assert len(list(main_text.style_rows(page))) <= len(page.nodes)
