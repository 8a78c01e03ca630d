"""Builders for small corpora. All words, junk and damage are made up for the tests."""

import os
import random
import re
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from streetpulse.llm.queries import END_ID, TOKENIZER_FILE

SYLLABLES = {
    "en": "th er ing ou an st wh ly ed sh ea nt".split(),
    "de": "sch ung keit ü pf ein tz ge ver ö ach lich".split(),
    "es": "ción ado ñ os ll mente ez í ja rr ue co".split(),
    "ru": "пр ов ен ст ый ка ли то же щи".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "!!! ??? ...",
    "12 345",
    "\x00\x01 nul\x00inside",
    "ÀÉÎ İstanbul ΟΔΟΣ straße é ́x",
    "日本語のテキスト　no break 😀👍",
    "it's 's they're. a., b,. c.. <|endoftext|> x<|startoftext|>y.",
    "w" * 70_000,
]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "id row count score text_id class_id passages key_rows salt row_key partition quality spans "
    "source_id words draw"
).split()


class TextGenerator:
    """Generate random sentences from a few thousand words with skewed frequencies."""

    def __init__(self, seed: int = 0) -> None:
        self.random = random.Random(seed)

    def word(self, lang: str = "en") -> str:
        return "".join(
            self.random.choices(SYLLABLES[lang], k=self.random.choice([1, 2, 3, 3, 4]))
        )

    def words(self, num_words: int, lang: str = "en") -> list[str]:
        return [self.word(lang) for _ in range(num_words)]

    def text(self, num_words: int, lang: str = "en") -> str:
        separators = self.random.choices(
            [" ", ", ", ". ", ".\n"], [20, 1, 2, 1], k=num_words
        )
        return "".join(
            word + sep for word, sep in zip(self.words(num_words, lang), separators)
        ).strip()

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split()
        for index in self.random.sample(range(len(words)), num_edits):
            words[index] = self.word("ru")
        return " ".join(words)


def make_text_df(
    spark: SparkSession, rows: Mapping | Iterable[tuple], id_col: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame with an id column and a text column."""
    rows = list(rows.items() if isinstance(rows, Mapping) else rows)
    schema = pa.schema({id_col: pa.int64(), "text": pa.string()})
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_cols = [lit(name).alias(name) for name in [*CLASHING_COLUMNS, "a.b c"]]
    return df.select(extra_cols[0], "*", *extra_cols[1:])


def words_of(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return (text or "").encode().lower().split()


def plain_words(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split the text on non-alphanumeric ASCII characters."""
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def make_ngrams(words: list, n: int) -> list[tuple]:
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def reference_token_ids(
    texts: Iterable[str | None], filename: str = TOKENIZER_FILE
) -> list[list[int]]:
    """Encode each full text with the tokenizers library and append ``END_ID``."""
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / filename))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [END_ID]
        for text in texts
    ]
