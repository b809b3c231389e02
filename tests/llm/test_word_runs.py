"""Repeated passages, collocations and token alignment against plain versions."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchflow.llm import collocations, repeated_passages, token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words with passages that several of them share."""
    pick = random.Random(3)
    words = "Red red, green blue. Élan naïve 木 sea\tsky wind\nrain; of the".split(" ")
    passages = [" ".join(pick.choices(words, k=k)) for k in (8, 12, 20, 21, 40)]
    found = [None, "", " \n", "one", "sea " * 50, passages[4], passages[4]]
    for _ in range(70):
        parts = pick.choices(passages, k=2) + [" ".join(f"w{pick.randint(0, 30)}" for _ in range(pick.randint(0, 30)))]
        pick.shuffle(parts)
        found.append(" ".join(parts))
    return found


def without_repeats(texts, size):
    seen, out = set(), []
    for text in texts:
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        late = set()
        for start in range(len(words) - size + 1):
            window = tuple(words[start:start + size])
            if window in seen:
                late.update(range(start, start + size))
            seen.add(window)
        out.append((len(words), len(late), " ".join(w for k, w in enumerate(words) if k not in late)))
    return out


@pytest.mark.parametrize("frequent", [1_000_000, 3])
def test_only_passages_that_stand_earlier_go(spark, texts, monkeypatch, frequent):
    monkeypatch.setattr(repeated_passages, "frequent_from", lambda rows: frequent)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    found = repeated_passages.drop_repeated_passages(df).orderBy("doc_id").collect()
    assert [tuple(row)[1:] for row in found] == without_repeats(texts, 20)
    twice = repeated_passages.drop_repeated_passages(df.unionByName(df)).distinct().orderBy("doc_id")
    assert twice.collect() == found


def best_phrases(rows, least, top):
    uses, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 6):
                uses[lang or "und"].update(tuple(words[k:k + n]) for k in range(len(words) - n + 1))
    out = []
    for lang, count in uses.items():
        phrases = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        inside = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= count[p[i:j]]}
        ranked = []
        for p, a in phrases.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, total[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("print_bits", [64, 10])
def test_phrases_equal_a_plain_count_even_if_fingerprints_collide(spark, texts, print_bits):
    rows = [(k, text, (None, "en", "xx")[k % 3]) for k, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").withColumn("print", F.lit("clash"))
    found = collocations.collocations(df, least=6, top=40, print_bits=print_bits).collect()
    assert sorted(map(tuple, found)) == best_phrases([(lang, text) for _, text, lang in rows], 6, 40)
    assert collocations.collocations(df.limit(0)).count() == 0


def plain_alignment(aligner, vocabulary, text):
    """Token ids, groups and linked pairs, from both encodings of the whole text."""
    if not text:
        return [], [], "", []
    a, b = vocabulary.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    if b"".join(aligner.b_bytes[i] for i in b) != (" " + text).encode():
        return [], [], "", []
    ends_a, ends_b = list(accumulate(aligner.a_size[i] for i in a)), list(accumulate(len(aligner.b_bytes[i]) for i in b))
    groups, start = [], 0
    for end in sorted(set(ends_a) & set(ends_b)):
        groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if start < e <= end)
                               for ids, ends in ((a, ends_a), (b, ends_b))))
        start = end
    links = [(i, j) for i, p, q in zip(a, [0, *ends_a], ends_a) for j, s, e in zip(b, [0, *ends_b], ends_b)
             if s < q and p < e]
    return a, b, ";".join(groups), links


@pytest.mark.parametrize("chunk_chars,held_pairs", [(65_536, 1_000_000), (40, 5)])
def test_alignment_equals_whole_encodings(spark, texts, chunk_chars, held_pairs):
    rows = [*texts, " two  spaces <|endoftext|> \x00é́", "a mark that stands for a space: ▁", "木" * 90, texts[9],
            "x²._a;\r\r  (b)\r c\x1c d\x1d\x1e \u00a0 e \u2003f\u3000 g\n\n  h  \t", "it's 'tis we'll  'S"]
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    aligner = token_alignment.aligner_of(BYTES, PIECES)
    vocabulary = Tokenizer.from_file(BYTES)
    vocabulary.encode_special_tokens = True
    plain = [plain_alignment(aligner, vocabulary, text) for text in rows]
    docs = Counter(pair for *_, links in plain for pair in set(links))
    best = Counter()
    for (first, _), count in docs.items():
        best[first] = max(best[first], count)
    aligned = token_alignment.align(df, BYTES, PIECES, chunk_chars=chunk_chars, fan_in=3) \
        .withColumn("digest", F.sha2("groups", 256)).drop("groups")
    found = token_alignment.link_scores(aligned, token_alignment.vocabulary_size(PIECES), held_pairs)
    assert [tuple(row)[1:] for row in found.orderBy("doc_id").collect()] == [
        (len(a), len(b), groups.count("|"), hashlib.sha256(groups.encode()).hexdigest(), len(links),
         sum(docs[pair] == best[pair[0]] for pair in links), sum(docs[pair] for pair in links))
        for a, b, groups, links in plain]


def test_joining_fragments_is_associative():
    aligner = token_alignment.aligner_of(BYTES, PIECES)
    text = "Fragments join in any order, even here:  two spaces and unbrokenwords."
    for first in range(0, len(text), 5):
        for second in range(first, len(text), 7):
            a, b, c = (token_alignment.Fragment.of(part, aligner) for part in
                       (text[:first], text[first:second], text[second:]))
            left, right = a.then(b, aligner).then(c, aligner), a.then(b.then(c, aligner), aligner)
            assert left == right
            assert left.whole(aligner) == aligner.groups(" " + text)


def test_long_texts_are_aligned_by_one_python_step_at_a_time(spark, capsys):
    df = spark.createDataFrame([(1, "Some words. " * 20), (2, "short")], "doc_id int, text string")
    token_alignment.align(df, BYTES, PIECES, chunk_chars=40).explain()
    plan = capsys.readouterr().out
    # Short texts and chunks; the join of a text's chunks also finishes it.
    assert (plan.count("MapInArrow"), plan.count("FlatMapGroupsInPandas")) == (2, 1)
