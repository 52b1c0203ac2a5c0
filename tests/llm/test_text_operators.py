"""The text operators against brute-force versions on small tables with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from casetrail.llm import queries
from casetrail.llm.components import connected_components
from casetrail.llm.exact_dedup import exact_duplicates, grace_groups
from casetrail.llm.imatch import edit_robustness
from casetrail.llm.interpolated_lm import mixture_weights, score_texts
from casetrail.llm.mixing import mix_sources, repeated
from casetrail.llm.part_merging import PartMerger, gaps_of
from casetrail.llm.piece_codec import decode_pieces, encode_checked, encode_pieces
from casetrail.llm.pieces import load_pieces
from casetrail.llm.quality import learn_quality, score_quality
from casetrail.llm.repeated_spans import _block_places, drop_repeated_spans
from casetrail.llm.simhash import close_links, near_duplicates
from casetrail.llm.token_counts import count_tokens
from casetrail.llm.toxicity import fit_severity, learn_severity, score_severity

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, component_id string, of_source string"


@pytest.fixture(scope="module")
def texts():
    """Invented texts: near and exact copies, shared passages, null, empty, blank and very long ones."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 7))) for _ in range(400)]
    base = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 150))) for _ in range(60)]
    passage = " ".join(rng.choices(vocabulary, k=30))
    found = base + base[:12] + [t.replace(" ", "\n ", 1) for t in base[:6]] + [t + " zzz" for t in base[10:30]]
    found += [f"{t} {passage}" for t in base[30:40]] + [" ".join(rng.choices(vocabulary, k=30_000))]
    found += [None, None, "", " \t\n", "A", "a", "b c", "▁ a▁b", "x" * 5000, "= " * 400, "日本語 🙂\r\n\x00", "<s> </s><0x0A>"]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with sources, some null, and columns whose names the operators use themselves."""
    rows = [(k, t, None if k % 9 == 0 else f"s{k % 4}", "x", None) for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame):
    return {row[0]: row for row in frame.collect()}


def test_components_of_chains_stars_and_rings(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    star = [(500, k) for k in range(501, 560)]
    ring = [(1, 2), (2, 3), (3, 1)]
    found = by_id(connected_components(spark.createDataFrame(chain + star + ring, "a bigint, b bigint")))
    groups = defaultdict(set)
    for node, component in found.values():
        groups[component].add(node)
    assert sorted(map(sorted, groups.values())) == [[1, 2, 3], list(range(100, 161)), list(range(500, 560))]


def fingerprint(text):
    words = WORDS.findall((text or "").translate({k: k + 32 for k in range(65, 91)}))
    grams = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(docs, texts, empty):
    prints = {k: fingerprint(t) for k, t in texts.items()}
    smallest = dict(zip(prints, prints, strict=True))
    changed = True
    while changed:
        changed = False
        for a, b in itertools.permutations(prints, 2):
            if smallest[b] > smallest[a] and (prints[a] ^ prints[b]).bit_count() <= 3:
                smallest[b], changed = smallest[a], True
    found = by_id(near_duplicates(docs))
    assert {k: (r.fingerprint, r.component_id) for k, r in found.items()} == {
        k: (f"{prints[k]:016x}", smallest[k]) for k in prints
    }
    assert near_duplicates(empty).count() == 0


def test_crowded_files_lose_no_link(spark):
    rng = random.Random(3)
    centre = rng.getrandbits(63)
    prints = {centre} | {centre ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for _ in range(80)}
    frame = spark.createDataFrame([(p,) for p in prints], "bits bigint")
    for limit in (4, 8192):
        links = close_links(frame, file_limit=limit)
        assert connected_components(links).select("component").distinct().count() == 1
        assert all((a ^ b).bit_count() <= 3 for a, b in links.collect())


def test_exact_duplicates_with_and_without_spilling(docs, texts, empty):
    content = {k: re.sub(r"[\x20\x09-\x0D]", "", t or "") for k, t in texts.items()}
    groups = defaultdict(list)
    for k, value in content.items():
        groups[value].append(k)
    for table_bytes in (1, 64 << 20):
        for k, row in by_id(exact_duplicates(docs, table_bytes=table_bytes)).items():
            group = groups[content[k]]
            keep = min(group, key=lambda x: (-len(texts[x] or ""), x))
            digest = hashlib.sha256(content[k].encode()).hexdigest()
            assert tuple(row) == (k, keep, len(group), k == keep, digest)
    assert exact_duplicates(empty).count() == 0


def test_spilled_groups_are_whole():
    import zstandard

    pack = zstandard.ZstdCompressor().compress
    rows = [(k, pack(str(k % 37).encode() * 50)) for k in range(500)]
    assert sorted(grace_groups(iter(rows), 200)) == [(k, k % 37) for k in range(500)]


def test_repeated_spans_equal_a_scan_in_order(docs, texts, empty):
    seen, found = set(), by_id(drop_repeated_spans(docs))
    for k, text in texts.items():
        words = WORDS.findall(text or "")
        gone = set()
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            if window in seen:
                gone.update(range(start, start + 20))
            seen.add(window)
        row = found[k]
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert row.kept_text == " ".join(w for n, w in enumerate(words) if n not in gone)
        assert {n for a, b in zip(row.spans[::2], row.spans[1::2], strict=True) for n in range(a, b)} == gone
    assert drop_repeated_spans(empty).count() == 0


def test_language_model_base_score_and_gain(docs, texts, empty):
    tokens = {k: [*WORDS.findall((t or "").lower()), "\n"] for k, t in texts.items()}
    counts = Counter(w for k, words in tokens.items() if k % 3 for w in words)
    total = sum(counts.values())
    found = by_id(score_texts(docs, F.col("doc_id") % 3 != 0))
    for k, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        row = found[k]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert row.base_score == pytest.approx(base) and row.score < 0
    assert sum(r.score for r in found.values()) > sum(r.base_score for r in found.values())
    assert score_texts(empty, F.lit(True)).count() == 0


def test_language_model_score_equals_the_mixture_of_estimates(spark):
    texts = ["a b a b c", "a b", None, "b b b a", "unseen a"] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = by_id(score_texts(docs, F.col("doc_id") % 5 != 4))
    tokens = {k: [*(t or "").split(), "\n"] for k, t in enumerate(texts)}
    training = [k for k in tokens if k % 5 != 4]
    words = Counter(w for k in training for w in tokens[k])
    pairs = Counter(p for k in training for p in zip(["", *tokens[k]], tokens[k], strict=False))
    contexts = words | {"": len(training)}
    # A mixture lies between the least and the greatest of its estimates.
    for k, row in found.items():
        estimates = []
        for before, word in zip(["", *tokens[k]], tokens[k], strict=False):
            parts = (pairs[before, word] / max(1, contexts.get(before, 0)), words[word] / words.total(), 1 / (len(words) + 1))
            estimates.append((math.log10(max(min(parts), 1e-9)), math.log10(max(parts))))
        assert sum(e[0] for e in estimates) <= row.score <= sum(e[1] for e in estimates)


def test_mixture_weights_maximise_the_chance_of_held_out_tokens():
    rng = np.random.default_rng(1)
    cells = np.zeros((25, 120, 120))
    cells[3] = rng.integers(0, 5, (120, 120))
    cells[7, 0, 40:60] = 9
    weights = mixture_weights(cells, 400)
    ratio = np.concatenate([[0], 2.0 ** ((np.arange(1, 120) - 40) / 2)])

    def chance(group, mix):
        mixed = mix[0] * ratio[:, None] + mix[1] * ratio[None, :] + mix[2]
        return (cells[group] * np.log(mixed)).sum() + np.log(mix).sum()

    for group in (3, 7):
        best = chance(group, weights[group])
        for _ in range(200):
            assert chance(group, rng.dirichlet([1, 1, 1])) <= best + 1e-3 * abs(best)
    assert (weights[:7] == weights[3]).all() and (weights[7:] == weights[7]).all()


def test_repeats_of_one_opening_spread_over_buckets(spark):
    opening = np.arange(30, dtype=np.uint64)
    chosen = set()
    for first in range(40):
        block = [(first * 1000 + k, opening) for k in range(50)]
        chosen |= {row["bucket"][0] for row in _block_places(block, 20, 8) if row["hashes"] == [None]}
    assert len(chosen) > 20


def test_mixing_meets_targets_and_limits(docs, texts, empty):
    rows = mix_sources(docs).select("doc_id", "source", "mix.*").collect()
    sizes = Counter()
    for r in rows:
        assert r["size"] == len(WORDS.findall(texts[r.doc_id] or "")) and 0 <= r.copies <= 3
        sizes[r.source] += r["size"]
    weights = {s: n % 3 + 1 for n, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    targets, capped = {}, set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        free = sum(w for s, w in weights.items() if s not in capped)
        targets = {s: 3 * sizes[s] if s in capped else left * w / free for s, w in weights.items()}
        over = {s for s in targets if s not in capped and targets[s] > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    again = mix_sources(docs)
    assert repeated(again).count() == sum(r.copies for r in rows)
    assert repeated(again).columns == docs.columns and mix_sources(empty).count() == 0


@pytest.fixture(scope="module")
def model():
    return queries.piece_model(os.environ["TOKENIZER_DIR"])


def test_token_counts_equal_the_library(docs, texts, model, empty):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = by_id(count_tokens(docs, model).select("doc_id", "n_tokens"))
    assert {k: r.n_tokens for k, r in found.items()} == {k: len(library.encode(t or "")) for k, t in texts.items()}
    assert count_tokens(empty, model).count() == 0


def test_merge_dropout_decodes_losslessly_and_varies(docs, texts, model, empty):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = {}
    for dropout, seed in ((0.0, 1), (0.2, 1), (0.2, 2)):
        rows = by_id(decode_pieces(encode_pieces(docs, model, dropout=dropout, seed=seed), model))
        assert {k: r.decoded for k, r in rows.items()} == {k: t or "" for k, t in texts.items()}
        ids[dropout, seed] = {k: r.token_ids for k, r in rows.items()}
    assert all(ids[0.0, 1][k] == library.encode(t or "") for k, t in texts.items() if "▁" not in (t or ""))
    assert ids[0.2, 1] != ids[0.2, 2] != ids[0.0, 1]
    checked = by_id(encode_checked(docs, model, dropout=0.2, seed=1))
    assert {k: r.token_ids for k, r in checked.items()} == ids[0.2, 1] and all(r.lossless for r in checked.values())
    assert decode_pieces(encode_pieces(empty, model), model).count() == 0
    assert encode_checked(empty, model).count() == 0


@pytest.mark.parametrize("dropout", [0.0, 0.1, 0.6, 1.0])
def test_merging_many_parts_equals_merging_them_one_by_one(model, dropout):
    pieces, rng = load_pieces(model), random.Random(21)
    parts = [part for part in pieces.parts("Übermäßig  lange information ▁x 심박 abc\U0001f600d" + " " * 20) for _ in range(30)]
    parts += [" " * rng.randrange(5) + "".join(rng.choices("etaonis", k=rng.choice([1, 2, 5, 9, 30, 90]))) for _ in range(300)]
    keys = np.array([rng.getrandbits(64) for _ in parts], dtype=np.uint64)
    found = PartMerger(pieces).merge(parts, keys, dropout)
    for k, (part, key) in enumerate(zip(parts, keys, strict=True)):
        symbols, runs = pieces.merged(part, gaps_of(key, dropout))
        assert (found.take(np.array([k])).tolist(), found.merges[k]) == (pieces.piece_ids(symbols), sum(runs))


def test_every_occurrence_draws_its_own_merge_skips(spark, model):
    word, n = "information", 3000
    docs = spark.createDataFrame([(k, f"\n{word}" * n) for k in (1, 2)], "doc_id bigint, text string")
    rows = by_id(encode_pieces(docs, model, dropout=0.1, key_columns=["doc_id"]).select("doc_id", "token_ids"))
    assert rows[1].token_ids != rows[2].token_ids
    *_, line_feed, whole = sentencepiece.SentencePieceProcessor(model_proto=model).encode(f"\n{word}")
    ids = rows[1].token_ids
    starts = [k for k, i in enumerate(ids) if i == line_feed]
    cuts = Counter(tuple(ids[a + 1 : b]) for a, b in itertools.pairwise([*starts, len(ids)]))
    assert cuts.total() == n and len(cuts) > 20
    # The word stays whole if none of its merges is skipped, or if those skipped come about in another way.
    assert 0.9 ** (len(word) - 1) - 0.04 < cuts[whole,] / n < 0.6


def test_fingerprints_and_edited_texts(docs, texts, empty):
    found, prints = by_id(edit_robustness(docs, least_share=0.02, most_share=0.5)), {}
    for k, text in texts.items():
        text, following = text or "", texts[(k + 1) % len(texts)] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        row = found[k]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        assert prints.setdefault(text, row.fingerprint) == row.fingerprint
        assert text != edited or row.near_edited == 1
    rows = list(found.values())
    assert sum(r.near_edited for r in rows) > 2 * sum(r.near_next for r in rows)
    assert edit_robustness(empty).count() == 0


def test_texts_without_lexicon_terms_are_told_apart(spark):
    texts = ["rare words only", "other scarce terms", "rare words only", " \n", *["common text here"] * 6]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = by_id(edit_robustness(docs, least_share=0.5, most_share=0.9))
    prints = [found[k].fingerprint for k in range(5)]
    assert prints[0] == prints[2] and len(set(prints)) == 4
    assert [set(p) == {"0"} for p in prints] == [False, False, False, True, False]
    assert found[0].near_next < 1


def test_ordinal_grades_are_ordered():
    rows = [(np.array([g, 9]), np.array([1.0, 1.0], np.float32)) for g in (0, 1, 2) for _ in range(30)]
    fitted = fit_severity(rows, np.repeat([0, 1, 2], 30))
    severity = [fitted.severity(*rows[k]) for k in (0, 30, 60)]
    assert severity[0] < 0.5 < severity[1] < 1.5 < severity[2]
    assert fitted.thresholds[0] < fitted.thresholds[1]


def test_toxicity_and_quality_on_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    documents, labels = queries.documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.col("doc_id") % 4 == 0
    toxic = learn_severity(documents, labels.where(~held_out))
    good = learn_quality(documents, labels.where(~held_out))
    scored = score_quality(score_severity(documents, toxic), good).join(labels.where(held_out), "doc_id")
    found = scored.select("severity", "toxic", "score", "quality").toPandas()
    assert ((found.severity >= queries.TOXIC_SEVERITY) == (found.toxic == 1)).mean() > 0.9
    assert ((found.score >= queries.GOOD_SCORE) == (found.quality == 1)).mean() > 0.85
    assert found.score[found.quality == 1].mean() > found.score[found.quality == 0].mean() + 0.2
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "¡!")], "doc_id bigint, text string")
    assert {0 <= r.score <= 1 for r in score_quality(score_severity(odd, toxic), good).collect()} == {True}
