import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from povlens.llm import byte_bpe, exact_dedup, language_id, license_scan, packing, quality
from povlens.llm import secret_scan, token_counts, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def rows_of(frame, *columns):
    return sorted((tuple(r) for r in frame.select(*columns).collect()), key=str)


def test_counts_and_encodings_equal_the_libraries(odd, tokenizers):
    import tiktoken
    from tokenizers import Tokenizer

    texts = [(r["doc_id"], r["text"] or "") for r in odd.collect()]
    counter = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    counted = token_counts.count_tokens(odd, os.path.join(tokenizers, "byte_bpe_50k.json"), limit=5)
    sizes = [len(counter.encode(t, add_special_tokens=False)) for _, t in texts]
    expected = [(i, len(t.encode()), n, n > 5) for (i, t), n in zip(texts, sizes, strict=True)]
    assert rows_of(counted, "doc_id", "n_bytes", "n_tokens", "over_limit") == sorted(expected, key=str)

    path = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    ranks = byte_bpe.ByteBpe.from_file(path).ranks
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = [np.array(library.encode_ordinary(t), "<u4") for _, t in texts]
    expected = [
        (i, len(x), hashlib.sha256(x.tobytes()).hexdigest(), hashlib.sha256(t.encode()).hexdigest())
        for (i, t), x in zip(texts, ids, strict=True)
    ]
    encoded = byte_bpe.round_trip(odd, path)
    assert rows_of(encoded, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == sorted(expected, key=str)
    column = odd.select("text", byte_bpe.decode(byte_bpe.encode(F.col("text"), path), path).cast("string").alias("back"))
    assert column.where("coalesce(text, '') <> back").isEmpty()


def test_packing_places_every_token_once(odd, tokenizers):
    placed = packing.pack_documents(odd, os.path.join(tokenizers, "word_bpe_49k.json"), capacity=64, keep_ids=True).collect()
    sequences = defaultdict(list)
    for r in placed:
        assert len(r["ids"]) == 4 * r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 64
    assert Counter(r["doc_id"] for r in placed if r["piece"] == 0) == Counter(r["doc_id"] for r in odd.collect())


def test_packing_encodes_distinct_words_once(tokenizers, monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "word_bpe_49k.json")
    library, encode, given = Tokenizer.from_file(path), packing._encoder(path), []
    texts = ["Tree house.\nTree,\thouse", "", " \n", "It's O'NEIL'S a1b2 ÀÉ!", "<|endoftext|>'s <|ENDOFTEXT|>", "H\u0331 T\u0308 \u0301x", "x\x85y\x1cz 日本語"]
    ids, stops = packing.token_ids(pa.array(texts), path, end_id=1)
    expected = [library.encode(text, add_special_tokens=False).ids + [1] for text in texts]
    assert [part.tolist() for part in np.split(ids, stops[:-1])] == expected
    monkeypatch.setattr(packing, "_encoder", lambda _: lambda strings: given.extend(strings) or encode(strings))
    packing.token_ids(pa.array(texts[:1] * 9), path, end_id=1)
    assert sorted(given) == ["", ",", ".", "house", "tree"]


def test_packing_plan_is_valid_for_any_lengths():
    draw = random.Random(2)
    for _ in range(300):
        capacity = draw.choice([10, 20, 50])
        counts = {n: draw.randrange(6) for n in draw.sample(range(1, capacity + 1), capacity // 3)}
        filled, used = Counter(), Counter()
        for length, nth, many, sequence, offset in sorted(packing.plan_packing(counts, capacity), key=lambda s: s[4]):
            for i in range(many):
                assert filled[sequence + i] == offset
                filled[sequence + i] += length
            used[length] += many
        assert all(used[n] == k for n, k in counts.items())
        assert max(filled.values(), default=0) <= capacity


def test_exact_duplicates_equal_grouping_by_text(odd):
    groups = defaultdict(list)
    for r in odd.collect():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r["text"] or "")].append(r["doc_id"])
    expected = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    found = exact_dedup.exact_duplicates(odd, block_chars=64)
    assert rows_of(found, "doc_id", "keep_id", "group_size", "text_sha256") == sorted(expected, key=str)
    assert found.where("kept").count() == len(groups)


def test_secrets_have_their_spans(spark):
    texts = [
        'a token: secret: abcdef12 secret: token: abcdefgh 😀 api_key="x/=1234567" é 0123456789abcdef01234567',
        "AKIA" * 8,
        ("0123456789abcdef" * 2 + "é ") * 600,
        "",
        None,
    ]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ratios = secret_scan.train_ratios(documents)
    assign = re.compile(secret_scan.ASSIGN)
    for r in secret_scan.find_secrets(documents, ratios).collect():
        text = texts[r["doc_id"]] or ""
        expected = [(m.start(), m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        assert [(s["start"], s["end"]) for s in r["spans"] if s["kind"] == "assign"] == expected
        expected = [m.span() for m in re.finditer("[0-9a-f]{24,}", text)]
        assert [(s["start"], s["end"]) for s in r["spans"] if s["kind"] == "hex"] == expected
    masked = [r[0] for r in documents.select(secret_scan.mask_secrets(F.col("text"), ratios)).collect()]
    assert masked[1] == "<secret>" and masked[4] is None and "01234567" not in masked[2]


def test_longest_site_rule_decides(spark):
    urls = {
        None: ("", "", None, "allow"),
        "nope": ("", "", None, "allow"),
        "http://A.Example.ORG/en/12?x": ("a.example.org", "/en/12", "example.org/en/1", "block"),
        "http://a.org/": ("a.org", "/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://x.com/login": ("x.com", "/login", None, "block"),
        "http://x.com/fr/login": ("x.com", "/fr/login", "com/fr/", "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    found = url_filter.filter_urls(pages, url_filter.default_rules(spark))
    assert rows_of(found, "page_id", "host", "path", "rule", "verdict") == [(i, *v) for i, v in enumerate(urls.values())]


def test_licence_phrases_and_notices(odd, spark):
    notice = license_scan.NOTICES["bsd"].upper()
    texts = spark.createDataFrame([(1, f"Under the MIT license! x {notice}"), (2, None), (3, "under the mit")], "doc_id long, text string")
    one, two, three = license_scan.scan_licences(texts).orderBy("doc_id").collect()
    assert (one["n_base"], one["first_word"], one["base_labels"], one["labels"]) == (1, 0, "mit", "bsd,mit")
    assert (two["n_words"], two["n_base"], two["labels"], three["n_base"]) == (0, 0, "", 0)
    assert license_scan.scan_licences(odd).count() == odd.count()


def test_quality_counts_equal_plain_python(odd, spark):
    extra = spark.createDataFrame([(20, "a b c a b c\nx # y\nx # y\n\n" * 9), (21, "a b c d a b c")], "doc_id long, text string")
    documents = odd.select("doc_id", "text").union(extra)
    expected = []
    for r in documents.collect():
        text = r["text"] or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        expected.append((r["doc_id"], len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)))
    found = quality.judge_quality(documents, documents.where("doc_id = 6"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert rows_of(found, *columns) == sorted(expected, key=str)


@pytest.mark.parametrize(("size", "least_rejected"), [("sf0.001", 0.5), ("sf0.01", 0.7)])
def test_good_documents_are_kept_in_every_language(spark, data_dir, size, least_rejected):
    documents = spark.read.parquet(f"{data_dir}/{size}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/{size}/labels.parquet").select("doc_id", "quality")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    found = quality.judge_quality(documents, labels.where((F.col("quality") == 1) & ~held_out))
    judged = found.where(~F.col("base_failed")).join(labels, "doc_id").join(documents.select("doc_id", "lang").dropna().distinct(), "doc_id")
    good = judged.where((F.col("quality") == 1) & held_out).groupBy("lang").agg(F.count("*").alias("n"), F.count_if("kept").alias("kept"))
    shares = {r["lang"]: r["kept"] / r["n"] for r in good.collect()}
    assert len(shares) > 1 and min(shares.values()) >= 0.9, shares
    bad, rejected = judged.where("quality = 0").agg(F.count("*"), F.count_if(~F.col("kept"))).first()
    assert rejected >= least_rejected * bad


def test_languages_of_held_out_documents(spark, data_dir, odd):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = language_id.identify_languages(documents).where("held_out").join(documents, "doc_id")
    right, known = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("lang")).first()
    assert right >= 0.98 * known
    assert {r["lang_pred"] for r in language_id.identify_languages(odd).where("doc_id <= 3").collect()} == {"und"}


@pytest.mark.parametrize("stage", range(5))
def test_pipeline_stages_take_odd_and_empty_tables(spark, odd, data_dir, stage):
    import corpus_pipeline

    documents = odd.selectExpr("doc_id", "text", "lang", "'s' as source", "cast(length(text) as long) as n_chars")
    name, run = corpus_pipeline.STAGES[stage]
    for table in (documents, documents.limit(0)):
        result = run(spark, table, f"{data_dir}/sf0.001")
        assert result.count() <= max(table.count(), 1000)
        assert stage == 4 or result.columns == documents.columns


@pytest.fixture
def resplit(spark):
    """Makes later scans split their files differently, as they do when executors join or leave."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    yield lambda: spark.conf.set(name, "1m")
    spark.conf.set(name, before)


@pytest.mark.parametrize(("stage", "dropped"), [(0, range(20, 30)), (1, range(30, 40)), (2, range(30, 40))])
def test_pipeline_drops_the_right_rows_if_files_are_split_anew(spark, tmp_path, resplit, stage, dropped):
    import corpus_pipeline

    texts = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(20)]
    texts += [f"short {i}" for i in range(10)] + texts[:10]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    result = corpus_pipeline.STAGES[stage][1](spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
    resplit()
    assert {r["doc_id"] for r in result.collect()} == set(range(40)) - set(dropped)


def test_rare_languages_are_learnt(spark):
    rows = [(i, f"some common words {i}", "en") for i in range(2000)] + [(5000, "sjaldgæf orð", "is"), (5001, "harvinaisia sanoja", "fi")]
    model = language_id.train_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), rows=50)
    assert set(model.langs) == {"en", "fi", "is"}


def test_repeated_ids_send_one_training_row_each(spark, monkeypatch):
    rows = [(i % 3, f"text number {i}", "en") for i in range(300)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    collect, sent = type(documents).toPandas, []

    def counted(frame):
        sent.append(collect(frame))
        return sent[-1]

    monkeypatch.setattr(type(documents), "toPandas", counted)
    language_id.train_languages(documents, rows=10)
    assert [len(x) for x in sent] == [3]
