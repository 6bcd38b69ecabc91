"""Corpus jobs against brute-force statements of their rules, on small made-up texts with odd rows."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import pytest

from promptledger.llm import (
    components,
    length_histogram,
    mixing,
    near_duplicates,
    packing,
    phrase_fingerprints,
    repeated_bytes,
    repeated_passages,
    staging,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, n_words string, row_id int"


def made_up_rows(seed=3, count=60):
    """Invented texts: copies, edited copies, shared passages, periodic and blank texts, nulls, one long text,
    repeated rows."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéß😀", k=rng.randint(1, 7))) for _ in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=80))
    texts = [None, "", " \n\t ", "one", "One", "a" * 1500, "x y " * 300, passage, passage.upper()]
    while len(texts) < count:
        words = rng.choices(vocabulary, k=rng.choice([3, 40, 120, 400]))
        kind = rng.random()
        if kind < 0.25 and texts[-1]:
            words = texts[-1].split(" ")
            for _ in range(max(1, len(words) // 60)):
                words[rng.randrange(len(words))] = "edited"
        elif kind < 0.5:
            words[1:1] = passage.split(" ")
        texts.append(" ".join(words) if kind < 0.9 else texts[rng.randrange(len(texts))])
    periodic = passage.split(" ")[:20] * 12
    texts += [" ".join(words) for words in (periodic, ["before", *periodic[7:], "after"], periodic[:130] + ["end"])]
    texts.append(" ".join(rng.choices(vocabulary, k=30_000)))
    rows = [(3 * i, t, "en", [None, "b", "a"][i % 3], 0, "clash", i) for i, t in enumerate(texts)]
    return rows + [rows[10], rows[20]]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def documents(spark, rows):
    staging.prepare(spark)
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_hold_every_token_once_without_padding(documents, rows, vocabulary):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    texts = {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [0] for r in rows}
    pieces = packing.pack_documents(documents, vocabulary).collect()
    repeats = Counter(r[0] for r in rows)
    covered, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = texts[p.doc_id][p.start : p.start + p.length]
        assert p.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        assert p.doc_tokens == len(texts[p.doc_id])
        covered[p.doc_id] += range(p.start, p.start + p.length)
        sequences[p.sequence_id].append((p.offset, p.length))
    for doc_id, ids in texts.items():
        assert sorted(covered[doc_id]) == sorted([*range(len(ids))] * repeats[doc_id])
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024 and end & (end - 1) == 0


def test_histogram_answers_every_limit(documents, rows, vocabulary):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    lengths = [len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids) for r in rows]
    histogram = length_histogram.length_histogram(documents, vocabulary).cache()
    found = {r.tokens: r for r in histogram.collect()}
    assert {n: r.documents for n, r in found.items()} == Counter(lengths)
    for n, r in found.items():
        assert r.documents_from == sum(x >= n for x in lengths)
        assert r.tokens_from == sum(x for x in lengths if x >= n)
        assert r.truncated_tokens == sum(min(x, n) for x in lengths)
        assert r.quantile == pytest.approx(sum(x <= n for x in lengths) / len(lengths))
    for r in length_histogram.totals_at_limits(histogram, [0, 1, 100, 10**6]).collect():
        assert r.truncated_tokens == sum(min(x, r.context_limit) for x in lengths)
        assert r.documents_over == sum(x > r.context_limit for x in lengths)


def expected_targets(sizes):
    """Targets by raising the level of all sources that aren't full, one full source at a time."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: i % 3 + 1 for i, s in enumerate(order)}
    targets, left, open_ = {}, sum(sizes.values()), set(order)
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] > 3 * sizes[s]}
        for s in full or open_:
            targets[s] = 3 * sizes[s] if full else level * weights[s]
        left -= sum(targets[s] for s in full)
        open_ -= full or open_
    return targets


def test_mix_meets_its_targets(spark):
    staging.prepare(spark)
    rng = random.Random(5)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "b", "b", "b", "b", "B", None])) for i in range(400)]
    rows += [(1000, None, "a"), (1001, "w " * 9, "tiny"), (1002, "", "zero")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    queue = mixing.fair_queue(documents)
    taken = sum((mixing.words_taken(mixing.F.lit(c)) for c in (1, 2)), mixing.words_taken(mixing.F.lit(0)))
    found = queue.withColumn("taken", taken).collect()
    assert len(found) == len(rows)
    for source, target in expected_targets(sizes).items():
        mine = [r for r in found if r.source == source]
        assert all(r.target == pytest.approx(target) and r.source_size == sizes[source] for r in mine)
        assert sum(r.taken for r in mine) == pytest.approx(target, abs=1)
        assert all(0 <= r.taken <= 3 * r.size for r in mine)
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == documents.columns
    words = sum(len(r.text.split()) for r in mixed.collect())
    assert words == sum(r.taken for r in found)


def near_groups(rows, size, percent):
    sets = {}
    for doc_id, text in {(r[0], r[1]) for r in rows}:
        words = (text or "").encode().lower().split()
        whole = [tuple(words)] if words else []
        sets[doc_id] = set(zip(*(words[k:] for k in range(size)))) if len(words) >= size else set(whole)
    group = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted([group[a], group[b]])
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d]) for d in sets}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(documents, rows, size, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 500)  # several blocks to a cluster
    found = near_duplicates.near_duplicate_groups(documents, size).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == near_groups(rows, size, 80)


@pytest.mark.parametrize("blocks", [1, 2])
def test_links_join_all_similar_sets_of_a_group(blocks):
    rng = random.Random(blocks)
    np = near_duplicates.np
    sets = []
    while len(sets) < 300:
        known = rng.choice(sets) if sets and rng.random() < 0.8 else rng.sample(range(1, 2**62), 40)
        sets.append([rng.randrange(2**62) if rng.random() < rng.choice([0.02, 0.2]) else x for x in known])
    sides = [rng.randrange(blocks) for _ in sets]
    hashes = [np.unique(near_duplicates.mix(np.array(x, np.uint64))) for x in sets]
    offsets = np.cumsum([0, *map(len, hashes)])
    registers = near_duplicates.registers_of(np.concatenate(hashes), offsets)
    links = list(near_duplicates.links_within(list(range(300)), sides, hashes, registers, 80))
    group = list(range(300))
    for a, b in links:
        assert near_duplicates.similar(hashes[a], hashes[b], 80)
        group = [group[a] if g == group[b] else g for g in group]
    for b in range(300):
        for a in range(b):
            if (blocks == 1 or sides[a] != sides[b]) and near_duplicates.similar(hashes[a], hashes[b], 80):
                assert group[a] == group[b]


def test_sets_just_below_the_limit_are_not_compared_one_by_one(monkeypatch):
    np, rng = near_duplicates.np, random.Random(3)
    common = rng.sample(range(2**62), 92)
    sets = [np.unique(np.array(common + rng.sample(range(2**62), 14), np.uint64)) for _ in range(200)]
    registers = near_duplicates.registers_of(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    compared, similar = [], near_duplicates.similar
    monkeypatch.setattr(near_duplicates, "similar", lambda *pair: compared.append(pair) or similar(*pair))
    assert not list(near_duplicates.links_within(list(range(200)), [0] * 200, sets, registers, 80))
    assert len(compared) < near_duplicates.BANDS * 200


def test_documents_of_a_task_are_linked_to_the_smallest_of_their_group(spark):
    words = [f"w{i}" for i in range(160)]
    rows = [(0, d, 0, " ".join(words[3 * d : 3 * d + 100])) for d in range(20)]  # each is similar to the next few only
    candidates = spark.createDataFrame(rows, "task int, doc_id bigint, block bigint, text string")
    links = near_duplicates.confirmed_links(candidates, 2, 80).collect()
    assert sorted(map(tuple, links)) == [(d, 0) for d in range(1, 20)]


@pytest.mark.parametrize("edges, most_steps", [([(0, i) for i in range(1, 50)], 0), ([(i, i + 1) for i in range(49)], 12)])
def test_components_take_few_steps(spark, edges, most_steps, monkeypatch):
    written = []
    monkeypatch.setattr(components, "staged", lambda df, name: written.append(name) or staging.staged(df, name))
    found = components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(50)]
    assert len(written) <= 1 + most_steps


def test_one_document_of_each_group_stays(documents, rows):
    kept = near_duplicates.keep_one_of_each_group(documents)
    assert kept.columns == documents.columns
    groups = {group for _, group in near_groups(rows, 5, 80).values()}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(groups)


@pytest.mark.parametrize("group_blocks", [512, 1])
def test_repeated_passages_match_all_windows(documents, rows, group_blocks, monkeypatch):
    monkeypatch.setattr("promptledger.llm.repeated_windows.GROUP_BLOCKS", group_blocks)
    first = {}
    words = {r[0]: (r[1] or "").encode().split() for r in rows}
    for doc_id in sorted(words):
        for s in range(len(words[doc_id]) - 49):
            first.setdefault(tuple(words[doc_id][s : s + 50]), doc_id)
    cleaned = repeated_passages.remove_repeated_passages(documents)
    found = cleaned.collect()
    assert len(found) == len(rows)
    for r in found:
        own = words[r.doc_id]
        gone = set()
        for s in range(len(own) - 49):
            if first[tuple(own[s : s + 50])] < r.doc_id:
                gone |= {*range(s, s + 50)}
        kept = [w for i, w in enumerate(own) if i not in gone]
        assert (r.n_words, r.n_removed) == (len(own), len(gone))
        assert (r.text or "").encode().split() == kept


@pytest.mark.parametrize("group_blocks", [512, 1])
def test_repeated_bytes_match_all_strings(documents, rows, group_blocks, monkeypatch):
    monkeypatch.setattr("promptledger.llm.repeated_windows.GROUP_BLOCKS", group_blocks)
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    times = Counter(t[s : s + 400] for _, t in texts for s in range(len(t) - 399))
    expected = Counter()
    for doc_id, text in texts:
        gone = set()
        for s in range(len(text) - 399):
            if times[text[s : s + 400]] > 1:
                gone |= {*range(s, s + 400)}
        kept = bytes(b for i, b in enumerate(text) if i not in gone)
        expected[doc_id, len(text), len(gone), len({i for i in gone if i - 1 not in gone}), kept] += 1
    found = repeated_bytes.remove_repeated_bytes(documents).collect()
    removed = [sum(s.end - s.start for s in r.spans) for r in found]
    assert Counter((r.doc_id, r.n_bytes, n, len(r.spans), bytes(r.kept)) for r, n in zip(found, removed)) == expected


def diverse(symbols):
    """Whether not all occurrences have the same neighbour; a text's edge (None) equals nothing."""
    return None in symbols or len(set(symbols)) > 1


@pytest.mark.parametrize("seed", range(20))
def test_maximal_repeats_have_all_occurrences(seed):
    rng = random.Random(seed)
    texts = [bytes(rng.choices(b"\x00ab"[seed % 2 :], k=rng.randint(1, 40))) for _ in range(rng.randint(1, 6))]
    texts.append(texts[0][1:])
    places = defaultdict(set)
    for i, text in enumerate(texts):
        for a in range(len(text)):
            for b in range(a + 3, len(text) + 1):
                places[text[a:b]].add((i, a))
    expected = set()
    for repeat, found in places.items():
        before = [texts[i][a - 1] if a else None for i, a in found]
        after = [(texts[i][a + len(repeat) :] or [None])[0] for i, a in found]
        if len(found) > 1 and diverse(before) and diverse(after):
            expected.add((len(repeat), frozenset(found)))
    blocks = [repeated_bytes.np.frombuffer(t, "u1") for t in texts]
    repeats = list(repeated_bytes.maximal_repeats(blocks, 3))
    assert len(repeats) == len(expected)
    assert {(r.size, frozenset(zip(r.blocks.tolist(), r.starts.tolist()))) for r in repeats} == expected


def test_fingerprints_of_edited_texts(documents, rows):
    order = sorted(((r[0], r[1] or "") for r in rows))
    found = sorted(phrase_fingerprints.fingerprint_documents(documents).collect(), key=lambda r: (r.doc_id, r.n_chars))
    expected = []
    for k, (doc_id, text) in enumerate(order):
        half = len(text) // 2
        edited = text[: len(text) - half] + order[(k + 1) % len(order)][1][:half]
        expected.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in found) == Counter(expected)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found)


def test_half_replaced_texts_are_nearer_than_others():
    rng = random.Random(9)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=rng.randint(500, 5000))) for _ in range(60)]
    marks = [phrase_fingerprints.fingerprint(t) for t in texts]
    for k, text in enumerate(texts[:-1]):
        edited = phrase_fingerprints.fingerprint(phrase_fingerprints.splice(text, texts[k + 1]))
        near = phrase_fingerprints.likeness(marks[k], edited)
        assert near > phrase_fingerprints.likeness(marks[k], marks[k + 1])
        assert phrase_fingerprints.likeness(marks[k], phrase_fingerprints.fingerprint(text)) == 1


def test_phrases_rebuild_the_text():
    ends = phrase_fingerprints.phrase_ends("abababcabc")
    assert ends == [1, 2, 4, 7, 10]


def test_empty_tables_give_no_rows(spark, vocabulary):
    staging.prepare(spark)
    none = spark.createDataFrame([], SCHEMA)
    for result in [
        packing.pack_documents(none, vocabulary),
        length_histogram.length_histogram(none, vocabulary),
        mixing.mix_documents(none),
        near_duplicates.near_duplicate_groups(none),
        repeated_passages.remove_repeated_passages(none),
        repeated_bytes.remove_repeated_bytes(none),
        phrase_fingerprints.fingerprint_documents(none),
    ]:
        assert result.count() == 0


def test_stages_return_other_columns_as_given(spark):
    names = ["same_text", "mix_words", "mix_finish", "mix_doc", "size", "target", "aside_3", "n_words", "n_removed"]
    schema = "doc_id bigint, text string, source string, " + ", ".join(f"{name} string" for name in names)
    texts = ["a b c d e f g", "h i j", " ".join(map(str, range(90))), "x " + " ".join(map(str, range(90)))]
    rows = [(i, text, "s", *[f"{name}{i}" for name in names]) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, schema)
    for kept in (near_duplicates.keep_one_of_each_group(documents), mixing.mix_documents(documents)):
        assert kept.columns == documents.columns
        found = kept.collect()
        assert found and all(tuple(r)[3:] == rows[r.doc_id][3:] for r in found)
