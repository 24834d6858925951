"""Personal data replaced by keyed surrogates of the same kind.

Every distinct value found in the texts gets a surrogate derived from a secret key, in
its own format: letters stay letters of their script and case, digits stay digits,
titled names keep their title and gender. The same value gets the same surrogate
everywhere, however it is written. Values that would share a surrogate, or get one that
is itself a value in the texts, are drawn again. Everything is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.operators.prefix import materialize
from moodlake.sources.tables import read_table

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
# Titles that tell a person's gender, in the languages and scripts covered.
FEMALE = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Mademoiselle", "Mlle", "Señora", "Sra", "Señorita", "Srta",
          "Doña", "Dra", "госпожа", "Госпожа", "κυρία", "Κυρία"]
MALE = ["Mr", "Sir", "Herr", "Monsieur", "Señor", "Sr", "господин", "Господин", "κύριος", "Κύριος"]
OTHER = ["Mx", "Dr", "Doctor", "Prof", "Professor", "Docteur", "Professeur", "Doktor", "Profesor", "Profesora", "доктор",
         "Доктор", "профессор", "Профессор", "δρ", "Δρ", "καθηγητής", "Καθηγητής"]
# Words that a name follows.
CUES = ["[Mm]y name is", "[Nn]ame:", "[Ii]ch heiße", "[Mm]ein Name ist", "[Jj]e m['’]appelle", "[Mm]e llamo",
        "[Mm]i nombre es", "[Мм]еня зовут", "[Μμ]ε λένε"]
_TITLES = rf"(?:(?:{'|'.join(FEMALE + MALE + OTHER)})\.? )"
_TITLE = rf"(?:(?:{'|'.join(CUES)}) {_TITLES}*|{_TITLES}+)"
_STARTS = "".join(sorted({title[0] for title in FEMALE + MALE + OTHER} | set("MmNnIiJjМмΜμ")))
_HEX4 = "[0-9A-Fa-f]{1,4}"
_END = r"(?![\p{L}\p{N}])"
_CARD16 = r"\d{4}(?:[ -]?\d{4}){3}"
# What is looked for, tried in this order wherever no letter or digit stands before.
PATTERNS = {
    "email": r"[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    "ip": rf"(?:{_OCTET}\.){{3}}{_OCTET}(?!\d|\.\d)",
    "ipv6": rf"(?=[0-9A-Fa-f:]*\d)(?:(?:{_HEX4}:){{7}}{_HEX4}|"
            rf"{_HEX4}(?::{_HEX4}){{0,5}}::(?:{_HEX4}(?::{_HEX4}){{0,5}})?)(?![\p{{L}}\p{{N}}:])",
    # Of the United States, Spain (two kinds), Britain and France.
    "national_id": r"(?:(?!000|666|9)\d{3}-\d{2}-\d{4}(?!-)|\d{8}-?[A-HJ-NP-TV-Z]|[XYZ]-?\d{7}-?[A-HJ-NP-TV-Z]|"
                   r"[A-CEGHJ-PR-TW-Z]{2} ?\d{2} ?\d{2} ?\d{2} ?[A-D]|"
                   rf"[12] ?\d{{2}} ?(?:0[1-9]|1[0-2]) ?\d{{2}} ?\d{{3}} ?\d{{3}} ?\d{{2}}){_END}",
    "card": rf"(?:{_CARD16}(?!\d|[ -]?\d{{3}}{_END})|{_CARD16}[ -]?\d{{3}}{_END}|"
            rf"3\d{{3}}[ -]?\d{{6}}[ -]?\d{{4,5}}{_END}|[2-6]\d{{12,18}}{_END})",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "secret": r"(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+|AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|"
              r"sk-[A-Za-z0-9_-]{20,}+)(?![A-Za-z0-9])",
    # With an area code in brackets or three groups, or with a leading zero; dates are none.
    "local_phone": r"(?:(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|0[1-9]\d{8,10}|"
                   r"(?!\d\d[./-]\d\d[./-](?:19|20)\d\d(?!\d))(?=(?:[ /.-]?\d){9,12}(?!\d))"
                   rf"0[1-9]\d{{0,3}}[ /.-]\d{{2,8}}(?:[ .-]\d{{2,4}}){{0,4}}){_END}",
    "name": rf"(?=[{_STARTS}]){_TITLE}(?:\p{{Lu}}\. )*\p{{Lu}}\p{{L}}+(?:-\p{{Lu}}\p{{L}}+)?"
            r"(?: \p{Lu}\p{L}+(?:-\p{Lu}\p{L}+)?)?",
}
ANY = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(PATTERNS.values())})"

# Syllables and gendered endings that names are made of, by script.
SYLLABLES = {
    "latin": "ba de fi go lu ma ne ri so ta ve wi no ka le mi",
    "cyrillic": "ба де фи го лу ма не ри со та ве ви но ка ле ми",
    "greek": "βα δε φι γο λυ μα νε ρι σο τα βε πι νο κα λε μι",
}
ENDINGS = {"latin": ("na", "ron"), "cyrillic": ("на", "рон"), "greek": ("να", "ρον")}
LETTERS = {"latin": "bcdfghjklmnpqrst", "cyrillic": "бвгдежзиклмнопрс", "greek": "βγδεζηθικλμνξοπρ"}
_HEX = "0123456789abcdef"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` refers to it.

    Without this the expression of a surrogate would be copied into itself hundreds of times.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def kind_of(value: Column) -> Column:
    """Which pattern a found value fits."""
    kind = F.lit("name")
    for name, pattern in reversed(list(PATTERNS.items())[:-1]):
        kind = F.when(value.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def is_personal(value: Column) -> Column:
    """Whether a found value is one: digits that are not in the usual four groups need a card's check digit."""
    digits = F.regexp_replace(value, "[ -]", "")
    return (kind_of(value) != "card") | value.rlike(f"^{_CARD16}$") | F.call_function("luhn_check", digits)


def _whole_ipv6(value: Column) -> Column:
    """All eight groups in lower case, without leading zeros."""
    groups = F.size(F.filter(F.split(value, ":"), lambda group: group != ""))
    zeros = F.concat(F.lit(":"), F.repeat(F.lit("0:"), F.lit(8) - groups))
    return F.regexp_replace(F.lower(F.rtrim(F.replace(value, F.lit("::"), zeros), F.lit(":"))),
                            "(^|:)0+(?=[0-9a-f])", "$1")


def identity(kind: Column, value: Column) -> Column:
    """What makes two spellings the same: numbers ignore separators, the rest ignores case."""
    return (F.when(kind.isin("phone", "local_phone", "card"), F.regexp_replace(value, r"\D", ""))
            .when(kind == "national_id", F.regexp_replace(value, "[ -]", ""))
            .when(kind == "ipv6", _whole_ipv6(value))
            .when(kind == "iban", F.replace(value, F.lit(" "), F.lit("")))
            .when(kind == "name", F.lower(F.regexp_replace(value, f"^{_TITLE}", "")))
            .otherwise(F.lower(value)))


def script_of(value: Column) -> Column:
    return (F.when(value.rlike(r"\p{IsCyrillic}"), "cyrillic").when(value.rlike(r"\p{IsGreek}"), "greek")
            .otherwise("latin"))


def _stream(*parts: Column) -> Column:
    """128 keyed hexadecimal digits."""
    seed = F.concat_ws("\x1f", *parts)
    return F.concat(F.sha2(seed, 256), F.sha2(F.concat(seed, F.lit("+")), 256))


def _refill(value: Column, stream: Column) -> Column:
    """The value with each letter and digit replaced by the stream's next, in its script and case."""
    def step(done: Column, char: Column) -> Column:
        nibble = F.substr(stream, done["used"] % 128 + 1, F.lit(1))
        letter = F.lit(None).cast("string")
        for script, letters in LETTERS.items():
            letter = F.when(char.rlike(rf"\p{{Is{script.title()}}}"), F.translate(nibble, _HEX, letters)).otherwise(letter)
        new = (F.when(char.rlike(r"\d"), F.translate(nibble, "abcdef", "274905"))
               .when(char.rlike(r"\p{Lu}"), F.upper(letter)).when(char.rlike(r"\p{L}"), letter))
        return F.struct(F.concat(done["text"], F.coalesce(new, char)).alias("text"),
                        (done["used"] + new.isNotNull().cast("int")).alias("used"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))
    return F.aggregate(F.split(value, ""), start, step, lambda done: done["text"])


def has_female_title(value: Column) -> Column:
    return F.regexp_extract(value, f"^{_TITLE}", 0).rlike(rf"(?:^| )(?:{'|'.join(FEMALE)})\.? ")


def _made_name(value: Column, female: Column, key: Column, attempt: Column) -> Column:
    """Title kept; each name made of syllables, the given name with an ending of the person's gender.

    Later attempts have longer names, so there are always enough.
    """
    title = F.regexp_extract(value, f"^{_TITLE}", 0)
    words = F.split(F.regexp_replace(value, f"^{_TITLE}", ""), " ")

    def made(word: Column, i: Column) -> Column:
        given = (F.size(words) == 2) & (i == 0)
        digits = _stream(key, F.when(given, "given").otherwise("family"), F.lower(word), attempt.cast("string"))
        return _let(_let(digits, lambda stream: spelled(word, given, stream)), lambda found: F.when(
            word == F.upper(word), F.upper(found)).otherwise(F.initcap(found)))

    def spelled(word: Column, given: Column, stream: Column) -> Column:
        found = F.lit(None).cast("string")
        for script, syllables in SYLLABLES.items():
            table = F.array(*map(F.lit, syllables.split()))
            parts = F.transform(F.sequence(F.lit(1), attempt + 5), lambda n: F.get(
                table, F.instr(F.lit(_HEX), F.substr(stream, n, F.lit(1))) - 1))
            body = F.array_join(parts, "")
            ending = F.when(female, ENDINGS[script][0]).otherwise(ENDINGS[script][1])
            whole = F.when(given, F.concat(F.substr(body, F.lit(1), attempt * 2 + 6), ending)).otherwise(body)
            found = F.when(script_of(word) == script, whole).otherwise(found)
        return found

    return F.concat(title, F.array_join(F.transform(words, made), " "))


def surrogate(kind: Column, value: Column, same: Column, female: Column, key: str, attempt: Column) -> Column:
    """The keyed replacement of a value, in the value's own format; ``female`` matters for names only."""
    return F.when(kind == "name", _made_name(value, female, F.lit(key), attempt)).otherwise(
        _let(_stream(F.lit(key), kind, same, attempt.cast("string")), lambda stream: _refilled(kind, value, stream)))


def _refilled(kind: Column, value: Column, stream: Column) -> Column:
    """A value other than a name, written anew with the digits of ``stream``."""
    octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (
        F.conv(F.substr(stream, i * 2 + 1, F.lit(2)), 16, 10).cast("int") % 254 + 1).cast("string")), ".")
    kept = F.when(kind == "phone", F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])|^\+", 0)).when(
        kind == "local_phone", F.regexp_extract(value, r"^(?:1[ .-]|0)?", 0)).when(
        kind == "iban", F.substr(value, F.lit(1), F.lit(2))).otherwise("")
    tail = F.when(kind == "email", F.regexp_extract(value, r"\.[^.]+$", 0)).otherwise("")
    inner = F.substr(value, F.length(kept) + 1, F.length(value) - F.length(kept) - F.length(tail))
    hexadecimal = F.substr(stream, F.lit(1), F.length(value))
    groups = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: F.substr(stream, i * 4 + 1, F.lit(4))), ":")
    return (F.when(kind == "ip", octets).when(kind == "ipv6", groups)
            .when(value.rlike("^[0-9a-f]{32,128}$") & (kind == "secret"), hexadecimal)
            .when(value.rlike("^[0-9A-F]{32,128}$") & (kind == "secret"), F.upper(hexadecimal))
            .otherwise(F.concat(kept, _refill(inner, stream), tail)))


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """(value, surrogate) for the distinct strings in ``values``, without collisions.

    All spellings of one identity share a draw. An identity draws again while a smaller one
    has the same surrogate, or while its surrogate is an identity itself. A person is female
    if any spelling has a female title.
    """
    kind = kind_of(F.col("value"))
    known = materialize(values.select("value", kind.alias("kind")).withColumn(
        "same", identity(F.col("kind"), F.col("value"))), "entities")
    drawn = known.groupBy("kind", "same").agg(
        F.min("value").alias("form"), F.max(has_female_title(F.col("value"))).alias("female")).withColumn(
        "attempt", F.lit(0))
    while True:
        made = surrogate(F.col("kind"), F.col("form"), F.col("same"), F.col("female"), key, F.col("attempt"))
        drawn = materialize(drawn.select("kind", "same", "form", "female", "attempt", _let(made, lambda new: identity(F.col("kind"), new)).alias("code")), "draws")
        shared = drawn.groupBy("kind", "code").agg(F.min("same").alias("owner"), F.count("*").alias("n")).where("n > 1")
        real = drawn.select("kind", F.col("same").alias("code"), F.lit(None).cast("string").alias("owner"))
        clash = materialize(shared.select("kind", "code", "owner").union(
            real.join(drawn.select("kind", "code"), ["kind", "code"], "left_semi")), "clashes")
        if clash.isEmpty():
            break
        again = drawn.join(clash, ["kind", "code"]).where("owner is null or owner <> same").select(
            "kind", "same", F.lit(1).alias("more")).distinct()
        drawn = drawn.join(again, ["kind", "same"], "left").select(
            "kind", "same", "form", "female", (F.col("attempt") + F.coalesce("more", F.lit(0))).alias("attempt"))
    made = surrogate(F.col("kind"), F.col("value"), F.col("same"), F.col("female"), key, F.col("attempt"))
    return known.join(drawn.select("kind", "same", "female", "attempt"), ["kind", "same"]).select("value", made.alias("surrogate"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; all columns and rows stay.

    ``key`` is a secret: without it surrogates can't be linked to values. Null and empty
    texts stay as they are, and so do texts without personal data. Repeated rows change
    alike. Names are found only after a title or a cue such as "my name is". ``doc_id`` may be null or repeated, since rows are matched by their text alone.
    """
    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    digest = F.md5("text")
    held = materialize(docs.select(digest.alias("_text"), found.alias("values")).where("size(values) > 0").select(
        "_text", F.explode("values").alias("value")).distinct().where(is_personal(F.col("value"))), "personal_data")
    surrogates = materialize(assign_surrogates(held.select("value").distinct(), key), "surrogates")
    maps = materialize(held.join(surrogates, "value").groupBy("_text").agg(F.map_from_entries(
        F.collect_list(F.struct("value", "surrogate"))).alias("_new")), "replacements")
    between = F.split("text", ANY, -1)
    replaced = F.concat(F.array_join(F.zip_with(F.slice(between, F.lit(1), F.size(between) - 1), found,
                                                lambda text, value: F.concat(text, F.coalesce(F.col("_new")[value], value))), ""),
                        F.element_at(between, -1))
    theirs = F.struct(*docs.columns).alias("theirs")
    changed = docs.select(theirs, "text", digest.alias("_text")).join(maps, "_text", "left").select("theirs", F.when(
        F.col("_new").isNull(), F.col("text")).otherwise(replaced).alias("text"))
    return changed.select(*[F.col("text") if name == "text" else F.col("theirs")[name].alias(name)
                            for name in docs.columns])


def private_documents(spark: SparkSession, tables_dir: str, key: str = "moodlake") -> DataFrame:
    """The whole documents table with personal data replaced."""
    return replace_personal_data(read_table(spark, tables_dir, "documents"), key).select("doc_id", "text")
