"""The length histogram against counts over the documents themselves."""

import os

from tokenizers import Tokenizer

from tributary.llm.length_histogram import at_limits, encoded_lengths, length_histogram

# Made-up texts; the last one holds the name of a special token.
TEXTS = ["", None, " \n" * 1_000_000 + "end", "one", "one two", "one two", "three four five " * 40, "ünï cödé 123 \n\n  x", "a<|endoftext|>b", "中文 \U0001f600"]


def test_histogram_answers_every_limit(spark):
    docs = spark.createDataFrame([(t, 1) for t in TEXTS], "text string, n_tokens int")
    lengths = encoded_lengths(docs)
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = [len(reference.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]
    assert sorted(r.n_tokens for r in lengths.collect()) == sorted(want)
    histogram = length_histogram(lengths)
    for r in histogram.collect():
        n = r.n_tokens
        assert r.documents == want.count(n)
        assert r.fitting == sum(x <= n for x in want)
        assert r.longer == sum(x > n for x in want)
        assert r.kept_tokens == sum(min(x, n) for x in want)
        assert r.total_tokens == sum(want)
        assert r["quantile"] == r.fitting / len(want)
    for r in at_limits(histogram, [0, 2, 7, 10**6]).collect():
        assert (r.fitting, r.kept_tokens) == (
            sum(x <= r.context_limit for x in want),
            sum(min(x, r.context_limit) for x in want),
        )
    assert length_histogram(encoded_lengths(docs.limit(0))).count() == 0
