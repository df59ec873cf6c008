"""Normalize text to a template by replacing numbers, names and units with typed placeholders."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.llm.expressions import null_to_empty

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
PLACEHOLDERS = (NUMBER, NAME, UNIT)

_TOKEN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+|[\p{N}\p{Sc}%]"

# Numbers that may be spelled out in questions.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()

# Units of length, mass, volume, time, speed, money and proportion.
UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres
    inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph
    $ € £ ¥ cent cents dollar dollars euro euros yen
    % percent degree degrees
""".split()

# Common sentence-initial words, which are not treated as names despite being capitalized.
SENTENCE_OPENERS = """
    After An And As At Before But By Calculate Each Every Find For From He Her His How If In It Of
    On She So That The Then There These They This To We What When Where Which Who Why With You
""".split()


def with_templates(df: DataFrame) -> DataFrame:
    """Replace ``text`` with two equal-length arrays, ``words`` and ``template``.

    Both ignore case, whitespace and punctuation. Names are detected by an uppercase letter followed
    by a lowercase one, regardless of position, so a passage's template does not depend on its
    context. Null text, or text without letters or digits, yields a single empty word.

    ``slots`` is the template with consecutive identical placeholders collapsed, as in multi-word
    names or numbers. ``bounds`` holds each slot's starting word index, followed by the word count.
    """
    tokens = F.array_join(
        F.regexp_extract_all(null_to_empty("text"), F.lit(_TOKEN), 0), " "
    )
    # Prefix names with an underscore, which never occurs in a token, before lowercasing.
    name_pattern = rf" (?=\p{{Lu}}\p{{Ll}})(?!(?:{'|'.join(SENTENCE_OPENERS)})(?![^ ]))"
    marked_text = F.regexp_replace(F.concat(F.lit(" "), tokens), name_pattern, " _")
    casefolded_df = df.withColumn(
        "text", F.replace(F.lower(marked_text), F.lit("ß"), F.lit("ss"))
    )

    def to_template_token(word: Column) -> Column:
        placeholder = (
            F.when(word == "_", NAME).when(word.isin(UNITS), UNIT).otherwise(NUMBER)
        )
        return F.when(
            word.isin("_", *string.digits, *UNITS, *NUMBER_WORDS), placeholder
        ).otherwise(word)

    def is_slot_start(pos: Column) -> Column:
        token = F.get("template", pos)
        return ~(
            token.eqNullSafe(F.get("template", pos - 1)) & token.isin(*PLACEHOLDERS)
        )

    words = F.split(F.ltrim(F.replace("text", F.lit("_"))), " ")
    truncated_tokens = F.split(
        F.ltrim(F.regexp_replace("text", " ([_0-9])[^ ]++", " $1")), " "
    )
    token_cols = {
        "words": words,
        "template": F.transform(truncated_tokens, to_template_token),
    }
    slot_cols = {
        "slots": F.filter("template", lambda _, pos: is_slot_start(pos)),
        "bounds": F.filter(F.sequence(F.lit(0), F.size("template")), is_slot_start),
    }
    return casefolded_df.withColumns(token_cols).withColumns(slot_cols).drop("text")
