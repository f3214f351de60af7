"""Small made-up documents, odd ones included, and the stored odd tables."""

import random

from pyspark.sql import types as T

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()),
    # A column that an operator might want to use for itself.
    T.StructField("score", T.StringType()),
])


def documents(spark, texts, first_id=0):
    """One row per text; a (doc_id, text) pair sets its own id."""
    rows = []
    for k, t in enumerate(texts):
        doc_id, text = t if isinstance(t, tuple) else (first_id + k, t)
        rows.append((doc_id, text, None, "a", None if text is None else len(text), "own"))
    return spark.createDataFrame(rows, DOCUMENTS)


def odd_texts(seed=5):
    """NULL, empty and blank texts, one word, repeats, unusual characters and a very long text."""
    rng = random.Random(seed)
    vocabulary = ["the", "of", "and", "stone", "River", "état", "naïve", "don't", "x" * 40, "12", "3.5", "!!", "东京", "🙂"]
    words = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    plain = [words(n) for n in (3, 14, 60, 200)]
    return [
        None, "", " ", "\n\n\n", "word", "two words", *plain, plain[2], plain[2] + " more", plain[3].upper(),
        "a\u00a0b\u2003c  d\t\te \n f\x1c g\x85h", "same same same same same same same same",
        "line one\nline two\nline three\nline one\nline two\nline three", words(20000),
        "it's we'll 'S ''s 's!'s   \n\n  end   ", "\u212aelvin \u017fecret ſ K",
    ]
