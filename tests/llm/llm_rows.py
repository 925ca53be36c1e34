"""Small made-up documents with odd rows for the tests."""

LONG = " ".join(f"word{i % 977}x{i}" for i in range(30_000))
TEXTS = [None, "", "   \n\t ", "one", "one two", "The quick brown fox jumps over the lazy dog by the river bank today",
         "the quick brown fox jumps over the lazy dog by the river bank today", "Naïve façade — 漢字 🎉  double  spaces ",
         " leading and trailing \n newline \r\n\t tabs  ", LONG, "a b a b a b a b", "x" * 5000, "same text", "same text", "same text"]


def documents(spark, texts=TEXTS):
    """doc_id, text and columns whose names clash with the operators' own."""
    rows = [(i, text, f"src{i % 3}" if i % 5 else None, "mine", 1, 2) for i, text in enumerate(texts)]
    rows += [(None, "no id", None, None, None, None), (3, "one", "src0", "mine", 1, 2), (3, "one", "src0", "mine", 1, 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row string, shard int, fp int")


def empty(frame):
    return frame.where("false")
