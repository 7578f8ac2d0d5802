"""Exact copies, near copies and repeated passages against plain Python on the same rows."""

from __future__ import annotations

import hashlib
import random
from itertools import combinations

import xxhash

from samples import ODD_TEXTS, documents, prose
from shopaudit.llm import content_sort, sentence_spans, simhash_positions


def test_each_group_of_equal_texts_keeps_its_largest_id(spark):
    texts = [*ODD_TEXTS, *ODD_TEXTS[4:9], "a ", "A", *["hot"] * 300, prose(1, 9000), prose(1, 9000)]
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    groups: dict[str, list[int]] = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    want = [(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g]
    assert sorted(map(tuple, content_sort.duplicate_groups(documents(spark, rows)).collect())) == sorted(want)
    assert content_sort.duplicate_groups(documents(spark, [])).isEmpty()


def test_dropping_copies_keeps_each_text_once_whatever_the_ids(spark):
    rows = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "b"), (None, "a"), (None, "c"), (None, "c"), (4, None), (5, "")]
    kept = content_sort.drop_duplicates(documents(spark, rows))
    assert kept.columns == documents(spark, []).columns
    assert sorted((r.text or "", r.doc_id or 0) for r in kept.collect()) == [("", 5), ("a", 2), ("b", 3), ("c", 0)]


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").translate(
        dict.fromkeys(range(9, 14), " ")).split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int], bits: int) -> dict[int, int]:
    label = {i: i for i in prints}
    changed = True
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= bits]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_near_copies_are_grouped_as_brute_force_does(spark):
    base = [prose(i, 600) for i in range(6)]
    texts = [*ODD_TEXTS, *base, *(f"{b} tail{k}" for b in base for k in range(12)),
             *(b.replace(" ", "\n", 5).upper() for b in base)]
    rows = [(1000 - i, t) for i, t in enumerate(texts)]
    prints = {i: plain_fingerprint(t) for i, t in rows}
    label = components(prints, 2)
    got = simhash_positions.near_duplicate_groups(documents(spark, rows)).collect()
    assert sorted(map(tuple, got)) == sorted((i, f"{p:016x}", label[i]) for i, p in prints.items())
    kept = simhash_positions.drop_near_duplicates(documents(spark, rows))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label.values()))
    assert simhash_positions.near_duplicate_groups(documents(spark, [])).isEmpty()


def test_texts_that_share_an_id_are_neither_merged_nor_dropped_together(spark):
    one, other = prose(31, 600), prose(32, 600)
    rows = [(1, one), (5, one.replace(" ", "\n")), (5, other), (7, other.replace(" ", "\n"))]
    groups = simhash_positions.near_duplicate_groups(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.component_id) for r in groups) == [(1, 1), (5, 1), (5, 5), (7, 5)]
    kept = simhash_positions.drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(1, one), (5, other)]


def test_crowded_lists_link_like_small_ones():
    prints = [(5 << 40) ^ x for x in range(0, 4096, 3)]
    members = [(i + 1, p) for i, p in enumerate(prints)]
    linked = dict(simhash_positions.links_in_list(members, 2))
    want = components(dict(members), 2)
    assert {i: linked.get(i, i) for i, _ in members} == want


def test_repeated_passages_stay_once(spark):
    passage = prose(50, 70)
    rows = [(5, prose(1, 200) + " " + passage + " " + prose(2, 100)), (9, prose(3, 150) + "\n" + passage),
            (12, passage), (13, prose(4, 400)), (14, None), (15, ""), (16, prose(5, 8))]
    out = sentence_spans.drop_repeated_spans(documents(spark, rows))
    assert out.columns == documents(spark, []).columns
    got, given = {r.doc_id: r.text for r in out.collect()}, dict(rows)
    assert {i: got[i] for i in (5, 13, 14, 15, 16)} == {i: given[i] for i in (5, 13, 14, 15, 16)}
    assert got[12] == ""
    assert got[9].startswith(prose(3, 150)[:600])
    left = set(zip(*(got[9].split()[k:] for k in range(8)))) & set(zip(*(passage.split()[k:] for k in range(8))))
    assert len(left) <= 16      # at most the unfinished sentence at either end
    assert sentence_spans.drop_repeated_spans(documents(spark, [])).isEmpty()


def test_passages_in_unpunctuated_text_are_found(spark):
    passage = prose(60, 80, capitals=False)
    rows = [(i, f"{prose(100 + i, 90, capitals=False)} {passage} {prose(200 + i, 90, capitals=False)}") for i in range(5)]
    got = {r.doc_id: r.text for r in sentence_spans.drop_repeated_spans(documents(spark, rows)).collect()}
    assert got[0] == rows[0][1]
    for i in range(1, 5):
        removed = len(rows[i][1].split()) - len(got[i].split())
        assert 50 <= removed <= 80
        assert got[i].startswith(prose(100 + i, 90, capitals=False)[:200])


def test_passages_of_very_short_sentences_are_found(spark):
    passage = " ".join(w.upper() + "!!" for w in prose(70, 60, capitals=False).split())
    rows = [(1, f"{prose(6, 40)}\n{passage}\n{prose(7, 40)}"), (2, f"{prose(8, 40)}\n{passage}\n{prose(9, 40)}"),
            (3, f"{passage}\n{passage}"), (4, "No. Yes. No. Yes."), (5, "No. Yes. No.")]
    got = {r.doc_id: r.text for r in sentence_spans.drop_repeated_spans(documents(spark, rows)).collect()}
    assert (got[1], got[3], got[4], got[5]) == (rows[0][1], "", rows[3][1], rows[4][1])
    assert len(set(got[2].split()) & set(passage.split())) < 10
    assert got[2].startswith(prose(8, 40)[:100]) and got[2].endswith(prose(9, 40)[-100:])


def test_passages_without_spaces_are_found(spark):
    def signs(seed: int, n: int, first: int, count: int, stop: str) -> str:     # made-up text, not a language
        rng = random.Random(seed)
        return "".join(chr(first + rng.randrange(count)) + (stop if k % 17 == 16 else "") for k in range(n))

    for first, count, stop in ((0x4E00, 3000, "。"), (0x3042, 80, "！"), (0x0E01, 46, ""), (0x0E01, 46, " ")):
        passage = signs(1, 150, first, count, stop)
        rows = [(i, signs(10 + i, 90, first, count, stop) + passage + signs(20 + i, 90, first, count, stop)) for i in range(4)]
        rows.append((9, signs(30, 300, first, count, stop)))
        got = {r.doc_id: r.text for r in sentence_spans.drop_repeated_spans(documents(spark, rows)).collect()}
        assert (got[0], got[9]) == (rows[0][1], rows[4][1])
        for i in range(1, 4):
            assert 90 <= len(rows[i][1]) - len(got[i]) <= len(passage)
            assert got[i].startswith(rows[i][1][:90]) and got[i].endswith(rows[i][1].rstrip()[-85:])


def test_odd_texts_pass_through_unchanged(spark):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS) if t not in ("word." * 3000,)] + [(3, "\n\n"), (None, "no id")]
    got = sentence_spans.drop_repeated_spans(documents(spark, rows)).collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in got) == sorted((i or -1, t or "") for i, t in rows)


def test_copies_of_an_ordinary_text_are_neighbours(spark):
    """Only the text with half of all rows is dealt out over slices."""
    texts = [prose(i % 60, 30) for i in range(180)] + ["the same"] * 200
    runs = content_sort.sorted_runs(documents(spark, list(enumerate(texts))).select("doc_id", "text")).collect()
    ordinary = [r for r in runs if r.doc_id < 180]
    assert sum(r.new for r in ordinary) == len({r.digest for r in ordinary}) == 60
    assert sum(r.new for r in runs if r.doc_id >= 180) == len({r.slice for r in runs if r.doc_id >= 180}) > 1


def test_fingerprints_do_not_depend_on_pieces(monkeypatch):
    texts = [*(t or "" for t in ODD_TEXTS), prose(5, 700), "one two", "one two three"]
    want = simhash_positions.fingerprints(texts, 3)
    monkeypatch.setattr(simhash_positions, "PIECE_CHARS", 37)
    monkeypatch.setattr(simhash_positions, "GROUP_HASHES", 20)
    assert (simhash_positions.fingerprints(texts, 3) == want).all()
