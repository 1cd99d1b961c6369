"""Operators against brute force on small texts; all texts, addresses and numbers are
made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.functions.components import connected_components
from ledgerline.llm import (
    decontamination,
    near_duplicates,
    packing,
    personal_data,
    quality,
    repeated_lines,
    repeated_passages,
    token_counts,
    toxicity,
    warc,
)
from ledgerline.llm.texts import slices
from ledgerline.llm.tokens import vocabulary_path

WORDS = ["alder", "birch", "cedar", "ébène", "fir", "ginkgo", "holly", "iris", "juniper", "larch",
         "maple", "oak", "pine", "rowan", "spruce", "teak", "willow", "yew", "Ölbaum", "日本"]
ODD = [None, "", " \n\t", "a", "word", "\n\n", "x" * 3000]


def prose(seed, n):
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + chosen.choice(["", "", "", ".", ",", ".\n"])
                    for _ in range(n))


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts_match_plain_python(documents):
    texts = [*ODD, prose(1, 80), "one two three " * 40, prose(2, 30) + "\nA b | c | d | e\n" * 20,
             "\n".join([prose(3, 20)] * 4)]
    rows = documents(texts).select("doc_id", quality.line_quality(F.col("text")).alias("q")
                                   ).select("doc_id", "q.*").collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        own = words(text)
        windows = Counter(zip(own, own[1:], own[2:], strict=False))
        repeated = {i + k for i in range(len(own) - 2) if windows[tuple(own[i:i + 3])] > 1
                    for k in range(3)}
        lines = [line for line in text.split("\n") if words(line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(own), sum(map(len, own)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(own) < 50 or 100 * len(repeated) > 50 * len(own))


def test_cleaning_drops_lines_and_keeps_columns(documents):
    text = prose(4, 90) + "\nHome | News | Sport | Contact\n" + prose(5, 30)
    frame = documents([text, None, "Home | News | Sport | Contact\n" * 30])
    kept = quality.clean_documents(frame).collect()
    assert [row.doc_id for row in kept] == [0]
    assert kept[0].text == text.replace("Home | News | Sport | Contact\n", "")
    assert kept[0].length == "x"


def test_prose_that_mentions_boilerplate_stays(documents):
    prose_lines = prose(4, 90).replace("\n", " ") + " a design in oak, and a privacy policy to discuss"
    texts = [prose_lines, f"{prose_lines}\nAll rights reserved.\na sign in the window\nClick here now!"]
    kept = {r.doc_id: r.text for r in quality.clean_documents(documents(texts)).collect()}
    assert kept == {0: prose_lines, 1: f"{prose_lines}\na sign in the window\n"}


def test_archives_round_trip(spark, tmp_path):
    long = "<p>" + "é" * 700
    pages = {1: ("http://a.example/x y", long), 2: (None, long), 3: ("http://b.example", "short"),
             4: ("http://b.example", "short"), 5: ("http://c.example", None)}
    frame = spark.createDataFrame([(i, *page) for i, page in pages.items()],
                                  "page_id long, url string, html string")
    folder = f"file://{tmp_path}/archive"
    manifest = warc.write_archives(frame, folder, "2024-01-01T00:00:00Z", roll_bytes=300)
    assert manifest.count() > 1
    again = warc.write_archives(frame, f"{folder}-again", "2024-01-01T00:00:00Z", roll_bytes=300)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, manifest.collect()))
    rows = {r.page_id: r for r in warc.read_archives(spark, folder, with_payload=True).collect()}
    assert sorted(rows) == sorted(pages)
    for i, (_, html) in pages.items():
        payload = (html or "").encode()
        assert rows[i].payload_bytes == len(payload)
        assert rows[i].payload_digest == hashlib.sha1(payload).hexdigest()
        assert rows[i].payload == (None if i == 1 else payload)
    assert (rows[1].record_type, rows[1].refers_to, rows[1].url) == (
        "revisit", 2, "http://a.example/x%20y")
    assert {rows[i].record_type for i in (2, 3, 4, 5)} == {"response"}


def test_repeated_bytes_match_brute_force(documents):
    shared = prose(6, 60)
    texts = [*ODD, shared, prose(7, 40) + shared, shared[:300] + prose(8, 30), prose(9, 80),
             prose(9, 80), shared[100:] + shared[:350]]
    data = [(text or "").encode() for text in texts]
    counts = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    for row in repeated_passages.remove_repeated(documents(texts), with_text=True).collect():
        own = data[row.doc_id]
        gone = np.zeros(len(own), bool)
        for i in range(len(own) - 199):
            if counts[own[i:i + 200]] > 1:
                gone[i:i + 200] = True
        kept = bytes(np.frombuffer(own, np.uint8)[~gone])
        assert (row.n_bytes, row.n_removed, bytes(row.kept)) == (len(own), gone.sum(), kept)
        assert row.n_spans == np.diff(np.append(0, gone).astype(int)).clip(0).sum()


def test_long_texts_are_read_in_pieces(documents):
    chosen = np.random.default_rng(4)
    long = chosen.integers(97, 123, 3 * repeated_passages.SLICE_BYTES, np.uint8).tobytes().decode()
    edge = repeated_passages.SLICE_BYTES
    copies = [(100, 500), (edge - 150, edge + 150), (2 * edge - 199, 2 * edge + 1),
              (2 * edge + 900, 2 * edge + 1099), (len(long) - 200, len(long))]
    texts = [long, *["-".join(["", long[start:end], ""]) for start, end in copies]]
    rows = {r.doc_id: (r.n_removed, r.n_spans)
            for r in repeated_passages.remove_repeated(documents(texts)).collect()}
    found = [end - start if end - start >= 200 else 0 for start, end in copies]
    assert rows == {0: (sum(found), 4)} | {i: (n, int(n > 0)) for i, n in enumerate(found, 1)}


def test_passage_in_many_surroundings_is_dealt_by_window(documents):
    passage = prose(6, 60)
    texts = [prose(100 + i, 40) + passage + prose(200 + i, 40) for i in range(30)]
    data = [text.encode() for text in texts]
    counts = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    covered = {i: set() for i in range(len(texts))}
    ranges = repeated_passages.repeated_ranges(documents(texts), group_stretches=5)
    assert "explode(" not in ranges._jdf.queryExecution().toString()  # no row goes to many tasks
    for row in ranges.collect():
        covered[row.doc_id].update(range(row.start, row.end))
    for i, own in enumerate(data):
        assert covered[i] == {at + k for at in range(len(own) - 199)
                              if counts[own[at:at + 200]] > 1 for k in range(200)}


def test_repeated_lines_go_where_they_occurred_before(spark, documents):
    line = "the same line of more than fifteen words stands here and there and in one more place"
    texts = [None, f"short\n{line}", f"é\n  {line.upper()} \nshort", line]
    frame = documents(texts)
    units = repeated_lines.repeated_units(frame).drop("text_hash")
    assert sorted(map(tuple, units.collect())) == [
        (1, 6, 6 + len(line), False, 1, 6), (2, 2, 2 + len(line) + 3, True, 1, 6),
        (3, 0, len(line), True, 1, 6)]
    # Another text under an id that loses a line, and one without an id, stay whole.
    more = frame.union(spark.createDataFrame([(3, "x" * 90, "y"), (None, "x", "y")], frame.schema))
    kept = repeated_lines.remove_units(more, repeated_lines.repeated_units(more)).collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in kept) == [
        (-1, ""), (-1, "x"), (1, texts[1]), (2, "é\n\nshort"), (3, ""), (3, "x" * 90)]


def plain_repeats(texts, least):
    """Lines of runs that occur again, with whether an earlier copy exists."""
    runs = {}
    for i, text in enumerate(texts):
        lines = [(m.start(), m.end(), tuple(words(m[0].lower())))
                 for m in re.finditer(r"[^\n]+", text or "") if words(m[0])]
        for j in range(len(lines)):
            for k in range(j, len(lines)):
                own = [word for line in lines[j:k + 1] for word in line[2]]
                if sum(1 + len(word.encode()) // 16 for word in own) >= least:
                    runs.setdefault(tuple(line[2] for line in lines[j:k + 1]), []).append(
                        [(i, *line[:2]) for line in lines[j:k + 1]])
                    break
    found = {}
    for copies in runs.values():
        for place, run in enumerate(copies if len(copies) > 1 else []):
            for line in run:
                found[line] = found.get(line, False) or place > 0
    return found


def test_repeated_runs_match_brute_force(documents):
    chosen = random.Random(8)
    lines = ["of.", "Of", " the  end", "one two three four five six", "日本語の長い行には空白がありません" * 3,
             "a b c d e f g h i j k l m n o p q"]
    texts = [*ODD, *ODD] + ["\n".join(chosen.choices(lines, k=chosen.randint(1, 9)))
                            for _ in range(30)]
    for least in (4, 15):
        rows = repeated_lines.repeated_units(documents(texts), min_words=least).collect()
        assert {(r.doc_id, r.start, r.end): r.removed for r in rows} == plain_repeats(texts, least)
        assert len(rows) == len({(r.doc_id, r.start) for r in rows})


def test_repeated_passages_inside_longer_lines_are_found(documents):
    chosen = random.Random(5)

    def invented(n):
        return " ".join("".join(chosen.choices("abcdefghij", k=6)) for _ in range(n))

    passages = [invented(60) for _ in range(40)]
    texts = [f"{invented(30)} {passage} {invented(25)}" for passage in passages * 2]
    frame = documents(texts + [invented(200)])
    units = repeated_lines.repeated_units(frame)
    found = {}
    for row in units.collect():
        text = texts[row.doc_id]
        assert row.removed == (row.doc_id >= 40) and row.kept_doc_id == row.doc_id % 40
        assert text[row.start:row.end].strip() in passages[row.doc_id % 40]
        found[row.doc_id] = found.get(row.doc_id, 0) + len(words(text[row.start:row.end]))
    assert len(found) >= 76 and sum(found.values()) > 40 * len(found)
    for row in repeated_lines.remove_units(frame, units).where("doc_id between 40 and 79").collect():
        assert len(words(row.text)) == 115 - found.get(row.doc_id, 0)


def test_repeated_long_lines_go_as_a_whole(documents):
    chosen = random.Random(6)
    lines = [" ".join("".join(chosen.choices("abcdefghij", k=6)) for _ in range(n))
             for n in range(15, 95)]
    frame = documents([f"start {i}\n{line}\nend {i}" for i, line in enumerate(lines * 2)]
                      + ["\n".join(word * 2 for word in lines[-1].split())])
    rest = repeated_lines.remove_units(frame, repeated_lines.repeated_units(frame))
    assert {r.doc_id: r.text for r in rest.where("doc_id between 80 and 159").collect()} == {
        i: f"start {i}\n\nend {i}" for i in range(80, 160)}


def test_links_match_all_pairs(documents):
    texts = list(ODD)
    for seed in range(8):
        own = prose(seed, 200).split(" ")
        texts.append(" ".join(own))
        for at in (10, 60, 110):
            own[at] = f"changed{at}"
            texts.append(" ".join(own))
    texts += [texts[-1], texts[-1]]
    sets = []
    for text in texts:
        own = words(text)
        sets.append({tuple(own[i:i + 5]) for i in range(len(own) - 4)} or
                    ({tuple(own)} if own else set()))
    links = {i: {j for j, other in enumerate(sets) if i != j and own and other
                 and len(own & other) >= 0.8 * len(own | other)} for i, own in enumerate(sets)}
    for row in near_duplicates.join_similar(documents(texts)).collect():
        group, new = {row.doc_id}, {row.doc_id}
        while new:
            new = set().union(*(links[i] for i in new)) - group
            group |= new
        assert (row.class_id, row.n_links) == (min(group), len(links[row.doc_id]))


def test_one_row_of_each_group_stays(spark, documents):
    texts = [None, "", prose(1, 60), prose(1, 60), prose(2, 60)]
    frame = documents(texts)
    repeated = frame.union(frame.filter("doc_id in (1, 2, 4)"))
    nameless = repeated.union(spark.createDataFrame([(None, texts[2], "y")], frame.schema))
    kept = near_duplicates.keep_one_of_each(nameless)
    assert kept.columns == frame.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [0, 1, 2, 4, None]


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 40).selectExpr("id as a", "id - 1 as b")
    found = connected_components(edges.union(spark.sql("select 100L, 101L")))
    assert {(r.node, r.component) for r in found.collect()} == {
        *((i, 0) for i in range(1, 40)), (101, 100)}


def test_reordered_benchmark_item_is_found(spark, documents):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    halves = item.split()[6:] + ["then"] + item.split()[:6]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (10, item)],
                                      "item_id long, text string")
    frame = documents([None, "", prose(1, 50), f"x {item.upper()}! y", " ".join(halves),
                       "alpha beta gamma delta epsilon " + prose(2, 20)])
    leaks = decontamination.find_leaks(frame, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in leaks) == [(3, 7, 1.0), (4, 7, 1.0)]
    assert decontamination.remove_leaks(frame, benchmark).count() == 4


def test_short_items_are_found_whole(spark, documents):
    benchmark = spark.createDataFrame([(1, "Too short!"), (2, "short"), (3, "...")],
                                      "item_id long, text string")
    frame = documents(["too, SHORT too short", "too very short", "short", "to o short er", None])
    leaks = decontamination.find_leaks(frame, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.item_words) for r in leaks) == [
        (0, 1, 2), (0, 2, 1), (1, 2, 1), (2, 2, 1), (3, 2, 1)]


def test_leaks_go_without_an_id_too(spark, documents):
    item = prose(3, 30)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    frame = documents([item, prose(4, 30)])
    more = frame.union(spark.createDataFrame([(None, item, "y"), (None, "x", "y"), (0, "z", "y")],
                                             frame.schema))
    kept = decontamination.remove_leaks(more, benchmark)
    assert kept.columns == frame.columns
    assert sorted(r.text for r in kept.collect()) == sorted([prose(4, 30), "x", "z"])


def test_item_that_repeats_itself_is_found(spark, documents):
    item = "row your boat " * 20
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    frame = documents([prose(1, 30) + " " + item, "row your boat row your boat"])
    leaks = decontamination.find_leaks(frame.union(frame), benchmark).collect()
    assert [(r.doc_id, r.item_words, r.covered_words) for r in leaks] == [(0, 60, 60)]


def test_every_token_is_packed_once(documents):
    texts = [*ODD, *(prose(i, 37 * i) for i in range(1, 25)), "<|endoftext|> " + prose(1, 9)]
    frame = documents(texts)
    pieces = packing.pack_documents(frame, size=256, open_windows=4)
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]
    rows = pieces.toPandas()
    for doc_id, own in rows.sort_values("start").groupby("doc_id"):
        assert list(own.start) == [0, *own.length.cumsum()[:-1]]
        assert own.length.sum() == len(ids[doc_id]) == own.doc_tokens.iloc[0]
        for row in own.itertuples():
            part = np.array(ids[doc_id][row.start:row.start + row.length], "<u4")
            assert row.ids_crc32 == zlib.crc32(part.tobytes())
    filled = rows.groupby("sequence_id").length.sum()
    assert filled.max() <= 256 and filled.sum() > 0.9 * 256 * len(filled)
    rows = packing.token_sequences(frame, pieces).collect()
    assert sum(len(row.ids) for row in rows) == sum(map(len, ids))


def test_certain_spans_and_redaction(documents):
    texts = [None, "", "mail a.b@c.de_x@y.zz or 10.0.0.255, not 10.0.0.256",
             "é call +1 (212) 555-0100 or 4111 1111 1111 1111, not 4111 1111 1111 1112",
             "1" * 5000, "nothing here"]
    frame = documents(texts)
    rows = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.certain]
            for r in personal_data.personal_spans(frame).collect()}
    assert rows == {0: [], 1: [], 4: [], 5: [], 2: [
        ("email", "a.b@c.de"), ("email", "_x@y.zz"), ("ip", "10.0.0.255")], 3: [
        ("phone", "+1 (212) 555-0100"), ("card", "4111 1111 1111 1111")]}
    redacted = {r.doc_id: r.text for r in personal_data.redact_documents(frame).collect()}
    assert redacted[0] is None and redacted[5] == "nothing here"
    assert redacted[2].startswith("mail [EMAIL][EMAIL] or [IP]")


def test_documents_lose_exactly_their_own_data(spark):
    rows = [(None, "to a@b.cd", 1), (5, "to a@b.cd and more", 2), (5, "nothing to redact", 3),
            (5, "x@y.zw", 4), (None, None, 5)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    redacted = personal_data.redact_documents(frame)
    assert redacted.columns == frame.columns
    assert {r.spans: (r.doc_id, r.text) for r in redacted.collect()} == {
        1: (None, "to [EMAIL]"), 2: (5, "to [EMAIL] and more"), 3: rows[2][:2], 4: (5, "[EMAIL]"),
        5: (None, None)}


def test_certain_spans_match_plain_patterns(documents):
    def digits(text):
        return re.sub("[^0-9]", "", text)

    def luhn(number):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
               lambda m: all(int(part) < 256 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+",
                 lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)}
    chosen, bits = random.Random(6), ["a.b@c-d.ef", "@", "é", "10.0.0.1", "300.1.2.3", ".", " ", "-",
                                      "+49 (30) 123-45.67", "4111 1111 1111 1111", "0", "12", "x"]
    texts = [*ODD, *["".join(chosen.choices(bits, k=chosen.randint(1, 12))) for _ in range(400)]]
    for row in personal_data.personal_spans(documents(texts)).collect():
        text = texts[row.doc_id] or ""
        found = sorted((m.start(), kind, m.end()) for kind, (pattern, passes) in enumerate(
            patterns.values()) for m in re.finditer(pattern, text) if passes(m[0]))
        assert [tuple(span) for span in row.certain] == [
            (start, end, list(patterns)[kind]) for start, kind, end in found]


def test_unmarked_addresses_and_numbers_are_added(documents):
    texts = [f"{prose(i, 5 + i % 7)} +1 ({200 + i}) 555-{1000 + 7 * i} {prose(i, 9)} on 2024-01-{10 + i % 20} "
             f"for name{i}@mail{i % 9}.example.com {prose(i, 6)} 10 20 {30 + i % 60} " for i in range(400)]
    texts += ["Ask at (212) 555-0100 today", "or write to name [at] example.com", "from 2024-02-11 on"]
    rows = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans]
            for r in personal_data.personal_spans(documents(texts)).filter("doc_id >= 400").collect()}
    assert rows[400] == [("phone", "(212) 555-0100")]
    assert [kind for kind, _ in rows[401]] == ["email"] and "name [at] example.com" in rows[401][0][1]
    assert rows[402] == []


def test_examples_are_picked_by_parallel_tasks(documents, monkeypatch):
    plans, fit = [], personal_data.fit_trees
    monkeypatch.setattr(personal_data, "fit_trees", lambda rows, features: plans.append(
        rows._jdf.queryExecution().toString()) or fit(rows, features))
    personal_data.personal_spans(documents(["call +1 (212) 555-0100 or 10 20 30"]))
    assert plans and "Coalesce" not in plans[0]


def test_toxicity_on_held_out_texts(spark, documents):
    texts = [None, ""] + [prose(i, 60) + (" you grumblefish, blatherskite " * 2 if i % 3 == 0 else "")
                          for i in range(2, 300)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(2, 200)],
                                   "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(documents(texts), labels).collect()}
    assert len(scores) == 300 and all(0 <= score <= 1 for score in scores.values())
    right = [(scores[i] >= 0.5) == (i % 3 == 0) for i in range(200, 300)]
    assert sum(right) >= 95


def test_lexicon_matches_counts_of_every_term(spark, documents, tmp_path):
    texts = [prose(i, 40) + (" snorkelwit" if i % 50 == 0 else "") + (" mild" if i % 7 == 0 else "")
             for i in range(600)] + [None, ""]
    toxic = {i: int(i % 10 == 0) for i in range(602) if i % 3}
    labels = spark.createDataFrame([*toxic.items(), (9999, 1)], "doc_id long, label int")
    frame = documents(texts)
    training = frame.filter("doc_id < 100").withColumn("label", F.lit(0))
    lexicon = toxicity.learn_lexicon(frame, labels, training, f"file://{tmp_path}").collect()

    counts = {0: Counter(), 1: Counter()}
    for i, label in toxic.items():
        part = next(slices(pa.array([texts[i]])))
        counts[label].update(toxicity._text_terms(part)[1].view(np.int64).tolist())
    n_toxic, n_clean = sum(toxic.values()) + 1, len(toxic) - sum(toxic.values())

    def odds(n, total):
        return math.log((n + 0.5) / (total - n + 0.5))

    wanted = {term for term, n in counts[1].items() if n >= toxicity.TERM_TEXTS and odds(
        n, n_toxic) - odds(counts[0][term], n_clean) >= toxicity.TERM_LOG_ODDS}
    assert wanted and {row.term for row in lexicon} == wanted


def test_conflicting_labels_count_as_toxic(spark, documents):
    texts = [prose(i, 40) + (" you grumblefish" if i % 2 else "") for i in range(200)]
    rows = [(i, i % 2) for i in range(200)]
    scores = [{r.doc_id: r.score for r in toxicity.score_toxicity(
        documents(texts), spark.createDataFrame(own, "doc_id long, toxic int")).collect()}
        for own in (rows, [*rows, *[(i, 0) for i in range(1, 200, 4)]])]
    assert scores[0] == scores[1]


@pytest.fixture(scope="module")
def unigram():
    """The counter and the tokenizer library over one small unigram vocabulary."""
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    model = model_pb2.ModelProto()
    with open(vocabulary_path("piece_bpe_32k.model"), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1
    for piece in model.pieces:  # the library adds scores as 32-bit numbers
        piece.score = max(piece.score, -40_000)
    pieces = {p.piece: p.score for p in model.pieces if p.type == 1}
    return token_counts.UnigramCounter(pieces), sentencepiece.SentencePieceProcessor(
        model_proto=model.SerializeToString())


def test_token_counts_match_the_tokenizer(unigram):
    counter, tokenizer = unigram
    texts = ["", "a", " a  b ", "日本 ß\nx\ty", "the the then", "x" * 600, *(prose(i, 40) for i in range(50))]
    counts = np.concatenate([counter.count(part) for part in slices(pa.array(texts))])
    assert counts.tolist() == [len(ids) for ids in tokenizer.encode(texts)]


def test_empty_tables(spark, documents):
    none = documents(["x"]).filter("doc_id < 0")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (quality.clean_documents(none), repeated_passages.remove_repeated(none),
                   repeated_lines.repeated_units(none), near_duplicates.join_similar(none),
                   decontamination.find_leaks(none, benchmark), packing.pack_documents(none),
                   personal_data.personal_spans(none), toxicity.score_toxicity(none, labels)):
        assert result.count() == 0
