"""Line-first cleaning of texts, in native column expressions only.

Every line is judged first: lines of signs instead of punctuation, navigation
bars and boilerplate notices are removed.  A text that loses more than half of
its characters that way is rejected, as are texts that are too short or repeat
themselves too much.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A menu: three or more separators in one line, close together.
MENU = r"(?:[|»›·•][^|»›·•]*){3}"
SEPARATOR = r"[|»›·•]"
# Quotations, whose marks separate nothing.
QUOTED = r"«[^«»]*»|»[^«»]*«|‹[^‹›]*›|›[^‹›]*‹"
# Runs of signs where a text would have punctuation.
SIGN_RUN = r"[#*$%&<>!]{2,}"
# Marks that end a sentence: Latin, Greek, Armenian, Hebrew, Arabic, Indic, Tibetan, Burmese,
# Ethiopic, Khmer, Chinese and Japanese.
SENTENCE_MARK = r"[.!?…;։׃؟۔।॥།။።፧។៕。．｡！？]"
# Thai, Lao and Javanese are written without such marks.
UNMARKED_SCRIPT = r"[\p{IsThai}\p{IsLao}\p{IsJavanese}]"
# Notices that say nothing about their page: rights and licences, consent, and invitations to act,
# in English, German, French and Spanish.
NOTICES = (
    r"^\W*(?:©|copyright\b|\(c\) *\d{4})", r"all rights reserved", r"alle rechte vorbehalten", r"tous droits réservés",
    r"todos los derechos reservados", r"licen[sc]ed under", r"released under the", r"lizenziert unter", r"sous licence",
    r"bajo (?:la )?licencia",
    r"terms (?:of use|and conditions)", r"privacy policy", r"datenschutzerklärung", r"politique de confidentialité",
    r"política de privacidad", r"(?:we|site|page|website) uses? cookies", r"accept (?:all |our )?cookies",
    r"(?:verwende[nt]|nutz(?:t|en)) cookies", r"utilis(?:e|ons) des cookies", r"(?:usa|utiliza)(?:mos)? cookies",
    r"enable javascript", r"javascript aktivieren", r"activer javascript", r"active javascript",
    r"click here", r"hier klicken", r"cliquez ici", r"haga clic aquí",
    r"subscribe to our", r"sign up for (?:our|free|the newsletter)", r"newsletter abonnieren", r"abonnez-vous",
    r"suscr[ií]bete", r"share (?:this (?:page|post|article|story)|on \w+ *$)", r"lorem ipsum")


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "kept", "cleaned")


@dataclass(frozen=True)
class QualityLimits:
    """Limits of the rules; the defaults are meant for web text."""

    least_words: int = 50
    most_repeated_percent: int = 50    # of the words, in three-word windows seen before or again
    most_lost_percent: int = 50        # of the characters, in removed lines
    chars_per_separator: int = 40      # more separators than one in so many characters make a menu
    chars_per_sign_run: int = 20       # more sign runs than one in so many characters fail a line
    longest_without_mark: int = 300    # characters of a line without any sentence mark
    longest_notice: int = 200          # a longer line that holds a notice's words is kept
    notices: tuple[str, ...] = NOTICES  # patterns of their words, in any case


def _line_fails(line: Column, limits: QualityLimits) -> Column:
    size = F.length(line)
    separators = F.regexp_count(line, F.lit(SEPARATOR)) - F.regexp_count(line, F.lit(QUOTED))
    return ((line.rlike(MENU) & (separators >= 3) & (separators * limits.chars_per_separator > size))
            | (F.regexp_count(line, F.lit(SIGN_RUN)) * limits.chars_per_sign_run > size)
            | ((size > limits.longest_without_mark) & ~line.rlike(SENTENCE_MARK)
               & ~line.rlike(UNMARKED_SCRIPT))
            | ((size <= limits.longest_notice) & line.rlike("(?iu)" + "|".join(limits.notices))))


def _covered(starts: Column) -> Column:
    """Words covered by three-word windows that begin at the sorted ``starts``."""
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
        lambda done, at: F.struct((done["words"] + F.least(F.lit(3), at - done["last"])).alias("words"),
                                  at.alias("last")),
        lambda done: done["words"])


def judge(df: DataFrame, text_column: str = "text", limits: QualityLimits = QualityLimits()) -> DataFrame:
    """Add the measures and verdicts of every row, all within the row (no shuffle):

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to an
    earlier one), ``n_repeat_words`` (words in repeated three-word windows),
    ``base_failed``, ``kept`` and ``cleaned``, the text without its failed lines.
    A NULL text has no words, fails, and stays NULL in ``cleaned``.  Columns
    of ``df`` with these names are replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    own = [c for c in df.columns if c not in MEASURES]
    row = F.struct(*[F.col(f"`{c}`") for c in own]).alias("row")
    spaced = text
    for code in range(9, 14):
        spaced = F.replace(spaced, F.lit(chr(code)), F.lit(" "))
    # Arrays used more than once are columns of their own, so each is built once.
    step = df.select(row, text.alias("text"), F.array_remove(F.split(spaced, " "), "").alias("words"),
                     F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    n = F.size("words")
    windows = F.when(n >= 3, F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(
        F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)))) \
        .otherwise(F.array().cast("array<bigint>"))
    step = step.select(
        "row", "text", "lines", n.cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.filter("lines", lambda x: ~_line_fails(x, limits)).alias("good"), windows.alias("windows"))
    # Equal windows stand side by side once sorted; most texts have none.
    step = step.withColumn("placed", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda x, i: F.struct(x.alias("x"), i.alias("i"))))))
    repeated = F.filter("placed", lambda p, k: (p["x"] == F.get("placed", k - 1)["x"]).eqNullSafe(True)
                        | (p["x"] == F.get("placed", k + 1)["x"]).eqNullSafe(True))
    starts = F.sort_array(F.transform(repeated, lambda p: p["i"]))
    step = step.withColumn("n_repeat_words", F.coalesce(
        F.when(F.col("placed").isNotNull(), _covered(starts)), F.lit(0)).cast("bigint"))
    failed = ((F.col("n_words") < limits.least_words)
              | (100 * F.col("n_repeat_words") > limits.most_repeated_percent * F.col("n_words")))
    left = F.length(F.array_join("good", "")) * 100
    whole = F.length(F.array_join("lines", "")) * (100 - limits.most_lost_percent)
    found = F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (left >= whole)).alias("kept"),
        F.when(F.col(f"row.`{text_column}`").isNotNull(), F.array_join("good", "\n")).alias("cleaned"))
    # A filter on a generated column stays above the generator.  Below it, the
    # arrays would be built again for every element that is compared.
    return step.select("row", F.inline(F.array(found))).select(
        "row.*", *MEASURES)
