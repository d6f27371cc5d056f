"""Personal data replaced by keyed surrogates of the same kind.

Each value found (an e-mail address, phone or card number, IP address, social
security number, IBAN or a person's name) gets a surrogate drawn from a keyed
hash.  Equal values get equal surrogates everywhere, also when they are written
with other blanks, dashes or, in an address, capitals, so references stay
intact.  Surrogates that clash with each other or with a real value are drawn
again, so different values stay different.  Everything runs as built-in
functions on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewscope.llm.storage import stored

# Titles and first names by the gender that their bearers' surrogates keep.
FEMALE_TITLES = "Mrs Ms Miss Madam Frau Madame Mme Mlle Señora Sra Госпожа"
MALE_TITLES = "Mr Sir Herr Monsieur Señor Sr Господин"
FEMALE_NAMES = ("Alice Amelia Anna Barbara Carmen Charlotte Claire Elena Elizabeth Emily Emma Ingrid Isabelle Jennifer Jessica "
                "Julia Karen Laura Linda Lucía Maria María Mary Olivia Patricia Sarah Sofia Sophie Susan Ursula "
                "Анна Елена Мария Наталья Ольга Татьяна")
MALE_NAMES = ("Andreas Antonio Carlos Charles Christopher Daniel David François Hans James Javier Jean John Joseph José Juan Jürgen "
              "Klaus Luis Matthew Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas William Wolfgang "
              "Александр Алексей Владимир Дмитрий Иван Сергей")

# Titles that say nothing about gender.
TITLES = "Dr Prof Doctor Professor"
FEMALE_NAMES += (" Aisha Amina Andrea Angela Camila Catherine Christina Fatima Grace Hannah Helen Jane Kimberly Leila Lisa Margaret Mei Michelle "
                 "Nancy Natalia Nicole Nina Priya Rachel Rebecca Ruth Sandra Sara Stephanie Victoria Yuki Zainab")
MALE_NAMES += (" Ahmed Alexander Ali Andrew Anthony Benjamin Brian Carl Diego Edward Eric Fernando Frank George Hassan Henry Hiroshi Ibrahim "
               "Jack Jason Kevin Lucas Marco Mark Martin Mohamed Mohammed Muhammad Omar Pablo Patrick Raj Samuel Simon Steven Tom Wei Yusuf")

# Country codes of one and two digits; all others have three.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

_either = lambda *lists: "|".join(" ".join(lists).split())
_name = r"\p{Lu}[\p{L}'’-]*\p{Ll}"

# In the order in which they are tried; each begins where a word or number begins.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "phone": r"(?<![\p{L}\p{N}.+-])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}"
             r"|1[ .-](?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|[2-9]\d{2} [2-9]\d{2} \d{4}|0\d{2,4}[ -]\d{3,4}[ -]\d{3,4}(?![ -]\d))(?![\p{L}\p{N}])",
    "ip": r"(?<![\p{L}\p{N}.])(?:\d{1,3}\.){3}\d{1,3}(?![\p{L}\p{N}]|\.\d)",
    "ssn": r"(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}-])",
    "card": r"(?<![\p{L}\p{N}])\d{4}(?:\d{9,15}|[ -]\d{4}[ -]\d{4}[ -]\d{4}|[ -]\d{6}[ -]\d{5})(?![\p{L}\p{N}])",
    "iban": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "name": rf"(?<![\p{{L}}\p{{N}}])(?=\p{{Lu}})(?:(?:{_either(FEMALE_TITLES, MALE_TITLES, TITLES)})\.? {_name}|(?:{_either(FEMALE_NAMES, MALE_NAMES)}) {_name})(?: {_name})?(?![\p{{L}}\p{{N}}])",
}
# None begins inside a word, so one look back rules out most places in a text for all of them.
ANY = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(PATTERNS.values())})"


def kind_of(value: Column) -> Column:
    """Which of the kinds a found value has."""
    return F.coalesce(*[F.when(value.rlike(f"^(?:{p})$"), F.lit(kind)) for kind, p in PATTERNS.items()], F.lit("name"))


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def identity(value: Column) -> Column:
    """What ways of writing one value have in common."""
    return _once(value, lambda v: _once(kind_of(v), lambda kind: _identity(v, kind)))


def _identity(value: Column, kind: Column) -> Column:
    return (F.when(kind == "email", F.lower(value)).when(kind.isin("phone", "ssn", "card", "iban"), F.regexp_replace(value, "[ .()-]", ""))
             .otherwise(value))


def _luhn(value: Column) -> Column:
    """The Luhn sum of a value's digits, modulo 10; 0 for a valid card number."""
    digits = F.split(F.reverse(F.regexp_replace(value, r"\D", "")), "")
    weighted = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(weighted, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10


def _syllables(digest: Column, start: int, count: int, cyrillic: Column) -> Column:
    """A pronounceable capitalised word out of hex digits, in Latin or Cyrillic letters."""
    def spell(consonants: str, vowels: str) -> Column:
        hexes = "0123456789abcdef"
        return F.concat(*[F.translate(F.substring(digest, start + i, 1), hexes, vowels if i % 2 else consonants)
                          for i in range(2 * count)])
    return F.initcap(F.when(cyrillic, spell("бвгдзклмнпрстфхц", "аеиоуаеиоуаеиоуа")).otherwise(
        spell("bcdfghklmnprstvz", "aeiouaeiouaeioua")))


def surrogate(value: Column, key: str, attempt: Column) -> Column:
    """A value of the same kind and format, drawn by the key, the value and the attempt.

    Digits stay digits and punctuation stays.  Phone numbers keep their
    country code, cards their Luhn validity, and names their title, gender,
    script and number of words.  A surname has one surrogate whether it
    follows a title or a first name.
    """
    def digest(of: Column) -> Column:
        return F.sha2(F.concat_ws("\x1f", F.lit(key), attempt.cast("string"), of), 256)

    return _once(value, lambda v: _once(kind_of(v), lambda kind: _once(
        digest(_identity(v, kind)), lambda whole: _drawn(v, kind, whole, digest))))


def _drawn(value: Column, kind: Column, whole: Column, digest) -> Column:
    numbers = F.translate(whole, "abcdef", "271828")
    plain = F.regexp_replace(value, "[ .()-]", "")
    fixed = F.length(F.regexp_extract(plain, COUNTRY, 0))
    # The place of a letter or digit among those that count, whatever stands between them.
    place = lambda i: F.length(F.regexp_replace(F.substring(value, F.lit(1), i), "[ .()-]", ""))
    redrawn = F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(
        c.rlike("[0-9]") & (place(i) >= fixed), F.substring(numbers, place(i) % 64 + 1, 1)).otherwise(c)), "")
    body = F.substring(redrawn, F.lit(1), F.length(redrawn) - 1)
    card = F.concat(body, F.pmod(_luhn(value) - _luhn(F.concat(body, F.lit("0"))), F.lit(10)).cast("string"))
    octet = lambda i: F.conv(F.substring(whole, 2 * i + 1, 2), 16, 10)
    email = F.concat(F.lower(_syllables(whole, 1, 4, F.lit(False))), F.lit("."), F.substring(numbers, 20, 4), F.lit("@"),
                     F.lower(_syllables(whole, 30, 3, F.lit(False))), F.lit(".example.com"))
    letters = F.translate(F.upper(digest(plain)), "0123456789", "GHJKLMNPRS")
    iban = F.array_join(F.transform(F.split(redrawn, ""), lambda c, i: F.when(
        c.rlike("[A-Z]") & (i >= 2), F.substring(letters, place(i) + 1, 1)).otherwise(c)), "")

    cyrillic = value.rlike(r"\p{IsCyrillic}")
    female = value.rlike(rf"^(?:(?:{_either(TITLES)})\.? )?(?:{_either(FEMALE_TITLES, FEMALE_NAMES)})(?![\p{{L}}])")

    def word(part: Column, i: Column) -> Column:
        drawn = digest(part)
        given = F.concat(_syllables(drawn, 1, 3, cyrillic), F.when(cyrillic, F.when(female, F.lit("на")).otherwise(F.lit("н")))
                         .otherwise(F.when(female, F.lit("na")).otherwise(F.lit("n"))))
        family = F.concat(_syllables(drawn, 20, 4, cyrillic), F.when(cyrillic, F.when(female, F.lit("ова")).otherwise(F.lit("ов")))
                          .otherwise(F.lit("s")))
        title = part.rlike(rf"^(?:{_either(FEMALE_TITLES, MALE_TITLES, TITLES)})\.?$")
        return F.when(title & (i == 0), part).when((i == 0) | part.rlike(rf"^(?:{_either(FEMALE_NAMES, MALE_NAMES)})$"),
                                                   given).otherwise(family)

    name = F.array_join(F.transform(F.split(value, " "), word), " ")
    return (F.when(kind == "email", email).when(kind == "card", card).when(kind == "ip", F.concat_ws(".", *map(octet, range(4))))
            .when(kind == "iban", iban).when(kind == "name", name).otherwise(redrawn))


def redraw_clashes(values: DataFrame, key: str) -> DataFrame:
    """``(identity, attempt)`` of the values whose first surrogate was already taken, with the attempt that wasn't.

    All ways of writing a value stand and fall together.  Of values with the
    same surrogate the least keeps it.  A surrogate that is itself a real value
    is never kept.
    """
    drawn = stored(values.groupBy(identity(F.col("value")).alias("value")).agg(F.min("value").alias("written")).select(
        "value", "written", identity(surrogate(F.col("written"), key, F.lit(0))).alias("surrogate"), F.lit(0).alias("attempt")), "surrogates")
    while True:
        keepers = drawn.groupBy("surrogate").agg(F.min(F.struct("attempt", "value"))["value"].alias("keeper"), F.count("*").alias("n"))
        shared = keepers.where("n > 1").select("surrogate", "keeper")
        real = drawn.select(F.col("value").alias("surrogate")).join(keepers.select("surrogate"), "surrogate").withColumn(
            "keeper", F.lit(None).cast("string"))
        taken = stored(shared.unionByName(real).groupBy("surrogate").agg(
            F.when(F.count("keeper") == F.count("*"), F.min("keeper")).alias("keeper")), "clashes")
        if taken.isEmpty():
            return drawn.where("attempt > 0").select(F.col("value").alias("identity"), "attempt")
        again = F.col("keeper").isNull() | (F.col("keeper") != F.col("value"))
        clash = F.col("taken").isNotNull() & again
        drawn = stored(drawn.join(taken.withColumn("taken", F.lit(True)), "surrogate", "left").select(
            "value", "written", F.when(clash, identity(surrogate(F.col("written"), key, F.col("attempt") + 1)))
            .otherwise(F.col("surrogate")).alias("surrogate"),
            F.when(clash, F.col("attempt") + 1).otherwise(F.col("attempt")).alias("attempt")), "surrogates")


def replace_personal_data(docs: DataFrame, *, key: str, id_col: str = "doc_id", text_col: str = "text",
                          report_col: str | None = None) -> DataFrame:
    """The documents with personal data replaced by surrogates; all columns stay.

    ``report_col`` adds an array of ``(kind, surrogate)`` in order of
    appearance.  Null and empty texts stay as they are.  Repeated rows are
    replaced alike.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).alias("id"),
                       F.col(text_col).alias("text"), F.regexp_extract_all(text_col, F.lit(ANY), F.lit(0)).alias("found"))
    holders = stored(rows.select("id", F.explode(F.array_distinct("found")).alias("value")), "personal-data")
    redrawn = stored(redraw_clashes(holders.select("value").distinct(), key), "redrawn")
    others = F.lit(None).cast("map<string,int>")
    if not redrawn.isEmpty():
        known = holders.distinct().withColumn("identity", identity(F.col("value")))
        by_doc = stored(known.join(redrawn, "identity").groupBy(F.col("id").alias("holder")).agg(
            F.map_from_entries(F.collect_list(F.struct("value", "attempt"))).alias("others")), "redrawn-by-document")
        rows = rows.join(by_doc, rows["id"].eqNullSafe(by_doc["holder"]), "left")
        others = F.col("others")
    drawn = F.transform("found", lambda v: surrogate(v, key, F.coalesce(F.try_element_at(others, v), F.lit(0))))
    rows = rows.select("row", "text", "found", F.when(F.size("found") > 0, drawn).alias("drawn"))
    gaps = F.split("text", ANY, -1)
    replaced = F.array_join(F.zip_with(gaps, "drawn", lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    text = F.when(F.size("found") > 0, replaced).otherwise(F.col("text"))
    columns = [text.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns]
    if report_col:
        columns.append(F.coalesce(F.zip_with(F.transform("found", kind_of), "drawn", lambda kind, new: F.struct(
            kind.alias("kind"), new.alias("surrogate"))), F.array().cast("array<struct<kind:string,surrogate:string>>")).alias(report_col))
    return rows.select(*columns)
