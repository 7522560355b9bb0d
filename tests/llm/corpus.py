"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

import random
import zlib

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
VOCABULARY = [
    first + second + suffix
    for first in SYLLABLES
    for second in SYLLABLES
    for suffix in ("", "n")
]
# Column names that collide with the operators' output or internal columns.
CONFLICTING_COLUMNS = (
    "score toxicity ids decoded secrets kept n_words label lot digest weight word phase subwords "
    "paragraph family sequence_id offset prompt class_id vector a.b"
).split()


def generate_text(seed, num_words=60):
    """Generate ten-word sentences of synthetic words with a Zipf-like frequency distribution."""
    weights = [1 / (rank + 5) for rank in range(len(VOCABULARY))]
    words = random.Random(seed).choices(VOCABULARY, weights, k=num_words)
    return " ".join(
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t\r\x0b"),
    (4, "one"),
    (5, generate_text("long", 40_000)),
    (6, generate_text("twice")),
    (6, generate_text("twice")),
    (None, generate_text("no id")),
    (
        -7,
        "Ünï İstanbul ΣΑΣ 日本語。 😀👩‍👩‍👧 é a b c \x00\x1f it's 12.50 <|endoftext|>",
    ),
    (8, "x" * 30_000),
]


def create_documents_df(spark, rows, clashing=False):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.selectExpr(
        "*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS * clashing)
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds
