"""Read and write stop-word lists. Entries are used verbatim, without trimming or lowercasing."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession

from tonegauge.filesystem import Location
from tonegauge.functions.text import filter_valid_words

# Lists become literals in the query plan; a file longer than this is unlikely to be a stop-word list.
MAX_ENTRIES = 100_000

# The 153 words of the English stop-word corpus of NLTK, the Natural Language Toolkit.
_ENGLISH_STOP_WORDS = """
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers herself
    it its itself they them their theirs themselves what which who whom this that these those am is are was were be
    been being have has had having do does did doing a an the and but if or because as until while of at by for with
    about against between into through during before after above below to from up down in out on off over under again
    further then once here there when where why how all any both each few more most other some such no nor not only
    own same so than too very s t can will just don should now d ll m o re ve y ain aren couldn didn doesn hadn hasn
    haven isn ma mightn mustn needn shan shouldn wasn weren won wouldn
"""


def english_stop_words() -> list[str]:
    """Return the default English stop words."""
    return _ENGLISH_STOP_WORDS.split()


def _collect_entries(df: DataFrame) -> list[Row]:
    rows = df.take(MAX_ENTRIES + 1)
    if len(rows) > MAX_ENTRIES:
        raise ValueError(f"More than {MAX_ENTRIES} stop words")
    return rows


def read_stop_words(spark: SparkSession, path: str | None) -> list[str]:
    """Read one stop word per line, or return `english_stop_words` if `path` is None. Fails if the file is missing."""
    if path is None:
        return english_stop_words()
    Location(spark, path).require("Stop-word file")
    return [row.value for row in _collect_entries(spark.read.text(path))]


def write_stop_words(spark: SparkSession, words: Iterable[str], path: str) -> None:
    """Write stop words to a new file, one per line, skipping any that cannot match a token."""
    Location(spark, path).create_text(
        "".join(f"{word}\n" for word in filter_valid_words(words))
    )


def stop_word_lists(df: DataFrame) -> dict[str, list[str]]:
    """Collect the `word` values into lists keyed by `list_name`."""
    words_by_list: dict[str, list[str]] = {}
    for name, word in _collect_entries(df.select("list_name", "word")):
        words_by_list.setdefault(name, []).append(word)
    return words_by_list
