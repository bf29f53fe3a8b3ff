"""Each operator against a brute-force version or an exact round trip, on small rows with odd ones among them."""

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from chiplab.llm import (encoding, language_id, language_model, near_duplicates, neighbour_graph, packing, product_search,
                         sharding, source_mixing, token_counts, token_files)

WORD = re.compile("[^\x20\x09-\x0d]+")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pairs(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


def ordered(rows):
    return sorted(rows, key=lambda r: tuple((x is not None, x) for x in r))


def test_token_counts_are_the_librarys(docs, empty):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    want = []
    for doc_id, text in pairs(docs):
        n = len(library.encode(text, add_special_tokens=False).ids)
        want.append((doc_id, len(text.encode()), n, n > 1024))
    assert ordered(map(tuple, token_counts.token_counts(docs, tokenizer("byte_bpe_50k.json")).collect())) == ordered(want)
    assert token_counts.token_counts(empty, tokenizer("byte_bpe_50k.json")).count() == 0


def test_simple8b_round_trip_with_escapes():
    rng = np.random.default_rng(1)
    for n in (0, 1, 239, 240, 241, 5000):
        values = (rng.integers(0, 2**63, n, dtype=np.uint64) >> rng.integers(0, 64, n).astype(np.uint64))
        for x in (values, np.zeros(n, np.uint64), values | np.uint64(1 << 63)):
            assert (token_files.decode(*token_files.encode(x), n) == x).all()


def test_token_files_give_back_every_id(docs, empty, tmp_path):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    token_files.write_token_files(docs, tokenizer("byte_bpe_50k.json"), str(tmp_path / "files"))
    got = token_files.read_token_files(docs.sparkSession, str(tmp_path / "files")).orderBy("start").collect()
    start = 0
    for row, (doc_id, text) in zip(got, ordered(pairs(docs)), strict=True):
        ids = np.array(library.encode(text, add_special_tokens=False).ids + [2], "<u4").tobytes()
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        assert bytes(row.ids) == ids
        start += row.n_tokens
    assert token_files.token_file_digest(empty, tokenizer("byte_bpe_50k.json")).count() == 0


def test_packing_places_every_id_once(docs, empty):
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    got = packing.pack(docs, tokenizer("word_bpe_49k.json"), capacity=512).collect()
    want = []
    for doc_id, text in pairs(docs):
        ids = np.array(library.encode(text, add_special_tokens=False).ids + [0], "<u4")
        want += [(doc_id, k, s, len(ids[s:s + 512]), zlib.crc32(ids[s:s + 512].tobytes()))
                 for k, s in enumerate(range(0, len(ids), 512))]
    assert ordered(tuple(r)[:5] for r in got) == ordered(want)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 512
    # No more sequences than best fit needs for the pieces from the longest on.
    rooms = []
    for length in sorted((r.length for r in got), reverse=True):
        fitting = [x for x in rooms if x >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else 512) - length)
    assert len(sequences) <= len(rooms)
    assert packing.pack(empty, tokenizer("word_bpe_49k.json")).count() == 0


def test_crossover_closes_the_gaps_of_random_packings():
    rng = random.Random(3)
    lengths = [min(2047, int(rng.lognormvariate(5.5, 1)) + 1) for _ in range(1500)]
    packer = packing.Packer(lengths, 2048, rng)
    first = [packer.first() for _ in range(3)]
    best = packer.evolve(first, 40)[0]
    assert sorted(x for held in best for x in held) == list(range(1500))
    assert all(packer.fill(held) <= 2048 for held in best)
    by_length = packer.best_fit([], packer.longest_first(range(1500)))
    assert len(best) <= len(by_length) < min(map(len, first))


def test_word_end_tokens_are_the_librarys():
    with open(tokenizer("word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = encoding.Encoder(file.read())
    assert encoder.word_ends
    library, rng = Tokenizer.from_file(tokenizer("word_bpe_49k.json")), random.Random(5)
    # Made-up strings: contractions, white space, accents, other scripts, and characters that the faster way leaves out.
    texts = ["".join(rng.choice("ab S'sTtredvml019.,-_\n\t <|>é߲ªÀ中文。かなЖя한\x1c\0İKΣe\u0301") for _ in range(rng.randrange(40)))
             for _ in range(4000)] + ["", " ", "<|endoftext|>", "x" * 5000]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)]
    assert got == [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]


def components_by_brute_force(rows, size, percent):
    sets = []
    for _, text in rows:
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        sets.append({tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    label = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = label[a], label[b]
                label = [new if x == old else x for x in label]
    ids = defaultdict(list)
    for (doc_id, _), x in zip(rows, label):
        ids[x].append(doc_id)
    return [(doc_id, len(s), min((i for i in ids[x] if i is not None), default=None)) for (doc_id, _), s, x in
            zip(rows, sets, label)]


@pytest.mark.parametrize("size,group_nodes", [(2, 1), (5, 2048)])
def test_near_duplicates_match_brute_force(docs, empty, size, group_nodes, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP_NODES", group_nodes)
    got = near_duplicates.near_duplicates(docs, shingle_words=size).collect()
    assert ordered(tuple(r)[:3] for r in got) == ordered(components_by_brute_force(pairs(docs), size, 80))
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert near_duplicates.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("list_nodes", [3, 16384])
def test_sets_are_compared_only_where_signatures_are_similar(spark, list_nodes, monkeypatch):
    # Made-up texts: each shares an eighth of its words with many others, and every tenth has a near copy.
    rng = random.Random(8)
    passages = [" ".join(f"p{k}w{j}" for j in range(20)) for k in range(60)]
    texts = [" ".join(rng.sample(passages, 8)) for _ in range(120)]
    rows = list(enumerate(texts + [text + " and more words" for text in texts[::10]]))
    compared, differences = [], near_duplicates._differences

    def watched(docs, classes, pairs, *rest):
        compared.extend(pairs.collect())
        return differences(docs, classes, pairs, *rest)

    monkeypatch.setattr(near_duplicates, "LIST_NODES", list_nodes)
    monkeypatch.setattr(near_duplicates, "_differences", watched)
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2).collect()
    want = components_by_brute_force(rows, 2, 80)
    assert ordered(tuple(r)[:3] for r in got) == ordered(want)
    assert sum(doc_id != component for doc_id, _, component in want) >= 12
    assert len(compared) < len(rows)


def test_chains_of_similar_signatures_lead_to_the_first_row_of_a_list():
    rng = np.random.default_rng(3)
    chain = [rng.integers(0, 2**31, 64, dtype=np.int32)]
    for k in range(5):
        chain.append(chain[-1].copy())
        chain[-1][12 * k:12 * k + 12] = rng.integers(0, 2**31, 12, dtype=np.int32)
    alone = rng.integers(0, 2**31, 64, dtype=np.int32)
    signatures = [chain[0], alone, chain[5], chain[3], chain[1], chain[4], chain[2], chain[0], alone]
    marks = np.array([near_duplicates.signature_marks(x).view(np.uint64) for x in signatures]).T
    assert near_duplicates.group_heads(np.array([4] * 7 + [9] * 2), marks).tolist() == [0, 1, 0, 0, 0, 0, 0, 7, 8]


def test_language_model_beats_single_words_and_is_no_more_than_a_probability(docs, empty):
    got = language_model.score(docs, "doc_id % 7 <> 2").collect()
    assert len(got) == docs.count()
    assert all(r.base_score - 1 <= r.score < 0 for r in got)
    assert sum(r.score for r in got if r.held_out) > sum(r.base_score for r in got if r.held_out)
    assert {r.n_tokens for r in got if r.n_tokens == 1} == {1}
    assert language_model.score(empty, "true").count() == 0


def test_mixture_meets_its_targets(docs, empty):
    got = source_mixing.mix(docs, [5, 2, 1]).collect()
    by_source = defaultdict(list)
    for r in got:
        by_source[r.source_size, r.target].append(r)
    for (size, target), rows in by_source.items():
        assert target <= 2 * size and abs(sum(r.taken for r in rows) - target) <= max(r.size for r in rows)
    assert sum(t for _, t in by_source) == pytest.approx(1.5 * sum(r.size for r in got))
    assert ordered(map(tuple, got)) == ordered(map(tuple, source_mixing.mix(docs, [5, 2, 1]).collect()))
    assert source_mixing.mix(empty, [1]).count() == 0


def test_mixed_language_text_gets_spans(spark, empty):
    # Made-up sentences in two languages.
    english, german = "the weather is fine and they walk to the river", "das wetter ist schlecht und sie bleiben zu hause"
    train = spark.createDataFrame([(k, t, l) for k in range(20) for t, l in ((english, "en"), (german, "de"))],
                                  "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(1, f"{english} {english} {german}"), (2, None), (3, "12 !"), (4, "Das Wetter")],
                                  "doc_id long, text string")
    got = {r.doc_id: r for r in language_id.identify(asked, language_id.fit(train), penalty=4.0).collect()}
    assert [got[k].lang_pred for k in (1, 2, 3, 4)] == ["en", "und", "und", "de"]
    assert [tuple(s) for s in got[1].spans] == [(0, 20, "en"), (20, 29, "de")]
    assert language_id.identify(empty, language_id.fit(empty)).count() == 0


def test_viterbi_finds_the_best_path():
    rng = np.random.default_rng(3)
    scores, places = rng.normal(size=(12, 2)), np.array([0, 5, 5, 12])
    got = language_id.viterbi(scores, places, 0.7)
    for a, b in ((0, 5), (5, 12)):
        value = lambda path: sum(scores[a + k, s] for k, s in enumerate(path)) - 0.7 * sum(x != y for x, y in zip(path, path[1:]))
        paths = [[n >> k & 1 for k in range(b - a)] for n in range(1 << (b - a))]
        assert value(got[a:b].tolist()) == pytest.approx(max(map(value, paths)))


def test_shards_are_even_and_slots_gapless(docs, empty):
    got = sharding.shard(docs, shards=4).collect()
    assert ordered((r.doc_id, r.size, r.text_crc32) for r in got) == ordered(
        (i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in pairs(docs))
    shards = defaultdict(list)
    for r in got:
        shards[r.shard].append(r)
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in shards.values())
    sizes = [sum(r.size for r in rows) for rows in shards.values()]
    # One text alone is larger than a quarter of all; the others share what is left.
    rest = sorted(sizes)[:-1]
    assert len(shards) == 4 and max(rest) - min(rest) <= 0.05 * sum(rest)
    assert sharding.shard(empty).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(7)
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(rng.normal(size=(300, 8)))]
    rows += [(300 + k, rows[10][1]) for k in range(40)]
    rows += [(400, None), (401, [1.0, None]), (402, [float("nan")] * 8), (403, [float("inf")] * 8), (404, [0.0] * 8),
             (None, [1.0] * 8)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def usable(vectors):
    rows = [(r.vec_id, r.embedding) for r in vectors.collect() if r.vec_id is not None and r.embedding]
    return [(i, np.array(v)) for i, v in rows if None not in v and np.isfinite(v).all()]


def test_top_products_match_brute_force(vectors):
    rows = [(i, np.floor(256 * v).astype(int)) for i, v in usable(vectors)]
    want = []
    for i, q in rows:
        if i % 50 == 0:
            best = sorted((-int(q @ v), j) for j, v in rows if j != i)[:5]
            want += [(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)]
    assert sorted(map(tuple, product_search.top_products(vectors, "vec_id % 50 = 0").collect())) == sorted(want)
    assert product_search.top_products(vectors.limit(0), "true").count() == 0


@pytest.mark.parametrize("scale, kind", [(50, np.float32), (1e5, np.float64), (5e7, np.int64)])
@pytest.mark.parametrize("spread", [0.0, 1.5])
def test_many_queries_are_multiplied_with_a_bucket_without_rounding(scale, kind, spread):
    rng = np.random.default_rng(5)
    values = np.floor(scale * rng.normal(size=(400, 12)) * rng.lognormal(0, spread / 3, size=(400, 1))).astype("<i8")
    values[50:60] = values[0] + np.eye(12, dtype=int)[:10]
    bucket = values[np.argsort(-(values.astype(float) ** 2).sum(axis=1))]
    ids, queries, own = np.arange(400) % 390, np.vstack([values[:90], np.zeros((1, 12), int)]), np.arange(91)
    longest = [float(np.sqrt((v.astype(float) ** 2).sum(axis=1).max())) for v in (bucket, queries)]
    stored = [v.astype(product_search.whole_type(n)).tobytes() for v, n in zip((bucket, queries), longest)]
    found, asked = product_search.both_sides({
        "ids": ids.astype("<i8").tobytes(), "components": stored[0], "width": 12, "longest": longest[0],
        "query_ids": own.astype("<i8").tobytes(), "query_components": stored[1], "query_width": 12, "query_longest": longest[1]})
    assert found.numbers.dtype == kind
    lows = product_search.kth_products(asked, found, 4)
    want = set()
    for i, query in enumerate(queries):
        best = sorted((-int(query @ v), int(j)) for j, v in zip(ids, bucket) if j != i)[:4]
        assert lows[i] == float(-best[-1][0])
        want |= {(i, j, -s) for s, j in best}
    got = [row for part in product_search.best_in_bucket(asked, lows, found, 4) for row in zip(*map(np.ndarray.tolist, part))]
    assert len(got) == 4 * 91 and set(got) == want


def test_blocks_hold_components_in_the_narrowest_type(spark):
    rows = [(1, [3, -4]), (2, [2 ** 15 - 1]), (3, [-2 ** 15, 1]), (4, [2 ** 31]), (5, [])]
    for (i, numbers), size in zip(rows, (2, 2, 4, 8, 2)):
        length = float(np.sqrt((np.array(numbers, float) ** 2).sum()))
        row = (i, np.array(numbers, "<i8").tobytes(), length)
        block, = product_search._blocks(spark.createDataFrame([row], "vec_id long, components binary, length double"), 10).collect()
        assert len(block.components) == size * len(numbers)
        assert np.frombuffer(block.components, product_search.whole_type(block.longest)).tolist() == numbers


def test_queries_are_searched_in_blocks_as_large_as_buckets(spark, monkeypatch):
    tables, stored = {}, product_search.stored
    monkeypatch.setattr(product_search, "stored", lambda df, name: tables.setdefault(name, stored(df, name)))
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": "10000", "spark.sql.shuffle.partitions": "1"}
    before = {name: spark.conf.get(name) for name in settings}
    rows = list(enumerate(np.random.default_rng(2).normal(size=(900, 3)).tolist()))
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = product_search.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id < 800", k=1)
        assert found.select("query_id").distinct().count() == 800
        assert tables["query-blocks"].count() == 1
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_neighbours_have_exact_distances_and_high_recall(vectors):
    rows = [(i, v) for i, v in usable(vectors) if v.any()]
    got = neighbour_graph.nearest_neighbours(vectors, "vec_id % 20 = 0", width=60, visits=30, degree=10, rounds=2).collect()
    values, hits, n = dict(rows), 0, 0
    for i, q in rows:
        if i % 20 == 0:
            best = sorted((float(np.sqrt(((q - v) ** 2).sum())), j) for j, v in rows if j != i)[:10]
            found = {r.vec_id for r in got if r.query_id == i}
            hits, n = hits + len(found & {j for _, j in best}), n + 10
    assert hits >= 0.9 * n
    assert all(r.score == pytest.approx(np.sqrt(((values[r.query_id] - values[r.vec_id]) ** 2).sum())) for r in got)
    assert neighbour_graph.nearest_neighbours(vectors.limit(0), "true").count() == 0


def test_graph_is_refined_until_it_settles_and_walks_widen_with_it(spark):
    values = np.random.default_rng(11).normal(size=(3000, 24)).astype("<f4")
    nodes = spark.createDataFrame([(k, v.tobytes()) for k, v in enumerate(values)], "node long, light binary")
    graph = neighbour_graph.build_graph(nodes, degree=10).collect()
    assert len(graph) == 3000
    assert sum(r.fresh for r in graph) <= neighbour_graph.SETTLED * sum(len(r.near) for r in graph)
    widths = [neighbour_graph.walk_width(n) for n in (10, 50_000, 200_000, 1_000_000)]
    assert widths[0] == widths[1] == 300 and widths[1] < widths[2] < widths[3]


def test_repeated_rows_take_one_place_among_the_top_products(vectors):
    once = product_search.top_products(vectors, "vec_id % 50 = 0").collect()
    repeated = vectors.unionByName(vectors.where("vec_id % 25 = 0"))
    assert sorted(map(tuple, product_search.top_products(repeated, "vec_id % 50 = 0").collect())) == sorted(map(tuple, once))


def test_texts_without_an_id_are_linked_with_their_near_copies(spark):
    # Made-up texts: the one without an id links the two others, which share too little with each other.
    words = [f"w{k}" for k in range(60)]
    rows = [(1, " ".join(words[:50])), (None, " ".join(words[:56])), (2, " ".join(words[6:56])), (None, "alone here")]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2).collect()
    assert ordered(tuple(r)[:3] for r in got) == ordered(components_by_brute_force(rows, 2, 80))
    assert {r.component_id for r in got if r.doc_id} == {1}


def test_one_very_long_vector_leaves_the_others_their_neighbours(spark):
    values = np.random.default_rng(12).normal(size=(3000, 8))
    values[7] *= 1e8
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(values)], "vec_id long, embedding array<double>")
    got = neighbour_graph.nearest_neighbours(rows, "vec_id % 100 = 0", width=30, visits=10, degree=16, rounds=3).collect()
    hits = 0
    for i in range(0, 3000, 100):
        best = np.argsort(((values - values[i]) ** 2).sum(axis=1))[1:11]
        hits += len({r.vec_id for r in got if r.query_id == i} & set(best.tolist()))
    assert hits >= 0.9 * 300


def test_repeated_rows_leave_room_for_other_ids_with_the_same_vector(spark):
    rows = [(0, [1.0, 2.0])] * 15 + [(k, [1.0, 2.0]) for k in range(1, 6)] + [(k, [float(k), 0.0]) for k in range(6, 20)]
    rows = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbour_graph.nearest_neighbours(rows, "vec_id = 0", k=3, rounds=1).collect()
    assert sorted((r.rank, r.vec_id, r.score) for r in got) == [(1, 1, 0.0), (2, 2, 0.0), (3, 3, 0.0)]
