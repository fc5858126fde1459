"""Replacing personal data by surrogates that keep a text readable.

Every entity has an identity: a phone number its digits, a mail address its lower-case form.
The surrogate follows from the identity and a secret key, so one person or account has the
same surrogate everywhere.  It is of the same type and takes the format of the place it stands
in.  Persons are found after a title; each word of their name is then an entity wherever the
document has it, so that long and short forms of a name agree.  A first name is an entity of its
own for each gender, which the title tells.  Surrogates that two entities
would share, or that equal a real value in the corpus, are drawn again.  All work is done with
DataFrame functions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from paddock.llm.stage import staged
from paddock.sources.tables import read_table

MALE_TITLES = ("Mr", "Herr", "Señor", "Monsieur", "Господин")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Señora", "Madame", "Госпожа")
OTHER_TITLES = ("Dr", "Prof")
_NAMES = {
    ("latin", "male"): "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leo Martin Noel Oscar Paul",
    ("latin", "female"): "Anna Bella Clara Diana Emma Flora Greta Helena Ida Julia Katrin Laura Maria Nina Olga Paula",
    ("cyrillic", "male"): "Антон Борис Вадим Глеб Денис Егор Захар Иван Кирилл Лев Максим Никита Олег Павел Роман Семён",
    ("greek", "male"): "Άγγελος Βασίλης Γιώργος Δημήτρης Ηλίας Θωμάς Ιάκωβος Κώστας Λευτέρης Μάνος Νίκος Πέτρος Σταύρος Τάσος Φώτης Χρήστος",
    ("greek", "female"): "Άννα Βασιλική Γεωργία Δήμητρα Ελένη Ζωή Ηρώ Θάλεια Ιωάννα Κατερίνα Λίνα Μαρία Νίκη Ράνια Σοφία Χριστίνα",
    ("cyrillic", "female"): "Алла Вера Галина Дарья Елена Жанна Зоя Инна Кира Лидия Мария Нина Ольга Полина Раиса Софья",
}
_SYLLABLES = {"latin": "ba de fi go ka le mi no pa re si to va we zi lu", "cyrillic": "ба де фи го ка ле ми но па ре си то ва не зи лу",
              "greek": "βα δε φι γο κα λε μι νο πα ρε σι το ζα νε ξι λου"}
_ALPHABETS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЩЭЮЯ", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ")

_NAME_KINDS = ("male name", "female name", "surname")

# White space with at most one line break.
_GAP = r"(?=\s)[^\S\n]*+\n?+[^\S\n]*+"
_TITLES = rf"(?<!\p{{L}})(?:(?i:{'|'.join(MALE_TITLES + FEMALE_TITLES + OTHER_TITLES)})\.?{_GAP})++"
_INITIAL = r"\p{Lu}\."
_NAME = r"\p{Lu}(?:\p{L}++|['’]\p{Lu}\p{L}++)(?:['’]\p{Lu}\p{L}++|-\p{L}++)*+"
_PARTICLES = rf"(?:(?:van|von|der|den|de|la|las|los|del|di|da|dos|du|le|ten|ter|bin|al){_GAP})*+"
_PERSON = rf"{_TITLES}(?:{_INITIAL}(?:{_GAP})?+)*+{_PARTICLES}{_NAME}(?:{_GAP}{_PARTICLES}(?:{_NAME}|{_INITIAL})){{0,5}}+"
PATTERN = "|".join((
    r"(?<![\p{L}\w.+-])[\p{L}\w.+-]++@[\w-]++(?:\.[\w-]++)++",  # mail address
    r"(?<![\w.])[0-9a-fA-F]{32,}+(?!\w)",  # key or token
    r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)",  # IPv4 address
    r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){5,11}(?!\w)",  # phone number
    r"(?<![\w+])\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\w)",
    r"(?<![\w.+-])\d{3}[ .-]\d{3}[ .-]\d{4}(?![\w-]|[ .]\d)",
    r"(?<![\w.+-])\d{3}-\d{2}-\d{4}(?![\w-])",  # social security number
    r"(?<![\w.])\d(?:[ -]?\d){12,18}(?!\w)",  # card or account number
))


def _folded(name: Column) -> Column:
    return F.translate(F.lower(name), "’", "'")


def _kind(value: Column) -> Column:
    return (F.when(value.contains("@"), "mail").when(value.rlike(r"^[0-9a-fA-F]{32,}$"), "token")
            .when(value.rlike(r"^\p{L}$"), "initial")
            .when(value.rlike(r"^[\p{L}'’]+$"), F.when(F.array_contains("_female", _folded(value)), "female name")
                  .when(F.array_contains("_first", _folded(value)), "male name").otherwise("surname"))
            .when(value.rlike(r"^\d+\.\d+\.\d+\.\d+$"), "ip")
            .when(value.rlike(r"^[+(]|^\d{3}[ .-]\d{3}[ .-]\d{4}$"), "phone").otherwise("number"))


def _identity(kind: Column, value: Column) -> Column:
    return F.when(kind.isin("phone", "number"), F.regexp_replace(value, r"\D", "")).otherwise(_folded(value))


def _picked(words: str, hexadecimal: Column) -> Column:
    """The word of a list of 16 that a hexadecimal digit names."""
    return F.element_at(F.array(*(F.lit(w) for w in words.split())), F.conv(hexadecimal, 16, 10).cast("int") + 1)


def _surrogate(key: str, kind: Column, identity: Column, attempt: Column) -> Column:
    """A value of the same type, in the form that identities have.

    Names grow by a syllable with each attempt, so there are always more than persons.
    """
    drawn = F.sha2(F.concat_ws("\n", F.lit(key), kind, identity, attempt.cast("string")).cast("binary"), 256)
    digits = F.translate(drawn, "abcdef", "012345")
    size = F.length(identity)
    letters = F.translate(F.substring(drawn, 1, 10), "0123456789abcdef", "bdfgklmnprstvaei")
    mail = F.concat(letters, F.when(identity.rlike(r"\d.*@"), F.concat(F.lit("."), F.substring(digits, 20, 2))).otherwise(""), F.lit("@example.org"))
    octets = [F.conv(F.substring(drawn, at, 2), 16, 10) for at in (2, 4, 6)]
    ip = F.concat_ws(".", (F.conv(F.substring(drawn, 1, 1), 16, 10).cast("int") + 240).cast("string"), *octets)  # no host has these
    # 555 marks invented numbers; where too many are taken, any digits do.
    phone = F.when(size >= 10, F.concat(F.substring(identity, F.lit(1), size - 10), F.substring(digits, 1, 3),
                                        F.when(attempt < 4, "555").otherwise(F.substring(digits, 8, 3)), F.substring(digits, 4, 4))).otherwise(F.substring(digits, F.lit(1), size))
    token = F.substring(F.repeat(F.concat(drawn, F.sha2(drawn.cast("binary"), 256)), (size / 128).cast("int") + 1), F.lit(1), size)

    def name(script: str) -> Column:
        syllables = F.array_join(F.transform(F.sequence(F.lit(2), F.lit(60)), lambda at: _picked(_SYLLABLES[script], F.substring(drawn, at, F.lit(1)))), "")
        first = F.when(kind == "female name", _picked(_NAMES[script, "female"], F.substring(drawn, 1, 1))).otherwise(_picked(_NAMES[script, "male"], F.substring(drawn, 1, 1)))
        return F.lower(F.when(kind != "surname", F.concat(first, F.substring(syllables, F.lit(1), attempt * 2)))
                       .otherwise(F.substring(syllables, F.lit(1), attempt * 2 + 8)))

    person = (F.when(identity.rlike(r"\p{IsCyrillic}"), name("cyrillic")).when(identity.rlike(r"\p{IsGreek}"), name("greek"))
              .otherwise(name("latin")))
    return (F.when(kind == "mail", mail).when(kind == "ip", ip).when(kind == "phone", phone).when(kind == "token", token)
            .when(kind.isin(*_NAME_KINDS), person).otherwise(F.substring(digits, F.lit(1), size)))


def _in_format(kind: Column, value: Column, surrogate: Column) -> Column:
    """The surrogate with the separators and letter case of the value that it replaces."""
    digits = F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("at")), lambda done, c: F.when(
        c.rlike(r"^\d$"), F.struct(F.concat(done["text"], F.substring(surrogate, done["at"], F.lit(1))).alias("text"), (done["at"] + 1).alias("at")))
        .otherwise(F.struct(F.concat(done["text"], c).alias("text"), done["at"].alias("at"))), lambda done: done["text"])
    return (F.when(kind.isin("phone", "number"), digits).when((F.upper(value) == value) & (F.lower(value) != value), F.upper(surrogate))
            .when(kind.isin(*_NAME_KINDS), F.initcap(surrogate)).otherwise(surrogate))


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for every distinct (kind, identity), none shared and none equal to an identity."""
    known = staged(entities.select("kind", "identity").distinct(), "entities")
    drawn = staged(known.withColumn("attempt", F.lit(0)).withColumn(
        "surrogate", _surrogate(key, F.col("kind"), F.col("identity"), F.col("attempt"))), "surrogates")
    while True:
        owners = drawn.groupBy("kind", "surrogate").agg(F.min("identity").alias("owner"), F.count("*").alias("n")).filter("n > 1").drop("n")
        real = known.select("kind", F.col("identity").alias("surrogate"), F.lit(True).alias("real"))
        checked = drawn.join(owners, ["kind", "surrogate"], "left").join(real, ["kind", "surrogate"], "left").withColumn(
            "again", F.coalesce(F.col("real"), F.lit(False)) | F.coalesce(F.col("owner") != F.col("identity"), F.lit(False)))
        if checked.filter("again").isEmpty():
            return drawn.select("kind", "identity", "surrogate")
        attempt = F.col("attempt") + F.col("again").cast("int")
        drawn = staged(checked.select("kind", "identity", attempt.alias("attempt"), F.when(
            F.col("again"), _surrogate(key, F.col("kind"), F.col("identity"), attempt)).otherwise(F.col("surrogate")).alias("surrogate")), "surrogates")


def _other_initial(key: str, value: Column) -> Column:
    """Another letter of the same alphabet, always the same for one letter."""
    for letters in _ALPHABETS:
        turn = 1 + int(hashlib.sha256(key.encode()).hexdigest(), 16) % (len(letters) - 1)
        value = F.when(value.rlike(f"^[{letters}]$"), F.translate(value, letters, letters[turn:] + letters[:turn])).otherwise(value)
    return value


def _with_names(docs: DataFrame) -> DataFrame:
    """Add the first names of titled persons, those after a female title, and the pattern of all entities of the text.

    Words after the first that the text also has in lower case are no names: they begin a sentence.
    Parts of mail and web addresses, which often hold the name, don't count as such.
    """
    persons = F.regexp_extract_all("text", F.lit(_PERSON), F.lit(0))

    def names(person: Column) -> Column:
        words = F.split(F.regexp_replace(person, f"^{_TITLES}", ""), r"[\s-]+")
        words = F.filter(words, lambda word: word.rlike(r"^\p{Lu}[^.]"))
        return F.filter(words, lambda word, i: (i == 0) | ~F.rlike("text", F.concat(F.lit(r"(?<![\p{L}\p{N}.@_/-])"), F.lower(word), F.lit(r"(?![\p{L}\p{N}@_/-]|\.\p{L})"))))

    named = docs.withColumn("_persons", F.transform(persons, lambda person: F.struct(
        names(person).alias("names"), person.rlike(rf"(?i)^(?:\p{{L}}+\.?\s+)*?(?:{'|'.join(FEMALE_TITLES)})\.?\s").alias("female"))))

    def first_names(persons: str | Column) -> Column:
        return F.flatten(F.transform(persons, lambda person: F.transform(
            F.slice(person["names"], F.lit(1), F.greatest(F.size(person["names"]) - 1, F.lit(0))), _folded)))

    words = F.array_distinct(F.flatten(F.transform("_persons", lambda person: person["names"])))
    forms = F.array_join(F.array_distinct(F.flatten(F.transform(words, lambda word: F.array(word, F.upper(word), F.initcap(word))))), "|")
    forms = F.regexp_replace(forms, "['’]", "['’]")
    initials = F.concat(F.lit(r"|(?<!\p{L})\p{Lu}(?=\.(?:\s?\p{Lu}\.)*+\s?(?:"), forms, F.lit(r")(?!\p{L}))"))
    return named.withColumns({
        "_first": first_names("_persons"), "_female": first_names(F.filter("_persons", lambda person: person["female"])),
        "_pattern": F.when(F.size(words) > 0, F.concat(F.lit(PATTERN + r"|(?<!\p{L})(?:"), forms, F.lit(r")(?!\p{L})"), initials))
        .otherwise(F.lit(PATTERN))}).drop("_persons")


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_entities``, the number of places.

    Finds mail and IPv4 addresses, phone and social security numbers, numbers of 13 to 19 digits,
    hexadecimal keys of 32 or more, and the names of persons that the text once gives a title, at every
    place and each word of a name as a place of its own; titles stay.  Names may have several parts,
    hyphens, apostrophes, initials, particles and a line break between two words.  Texts without any, null ones too, stay as they
    are.  Rows and columns are kept, repeated rows too; a column n_entities is replaced.
    """
    docs = docs.drop("n_entities")
    columns = docs.columns
    has = F.coalesce(F.col("text").rlike(f"{PATTERN}|{_PERSON}"), F.lit(False))
    found = staged(_with_names(docs.filter(has)).withColumn("_found", F.regexp_extract_all("text", F.col("_pattern"), F.lit(0)))
                   .withColumn("_row", F.monotonically_increasing_id()), "texts-with-entities")
    places = found.select("_row", "_first", "_female", F.posexplode("_found").alias("at", "value")).withColumn("kind", _kind(F.col("value"))).withColumn(
        "identity", _identity(F.col("kind"), F.col("value"))).drop("_first", "_female")
    initials = F.col("kind") == "initial"
    replaced = places.filter(~initials).join(distinct_surrogates(places.filter(~initials), key), ["kind", "identity"]).select(
        "_row", F.struct("at", _in_format(F.col("kind"), F.col("value"), F.col("surrogate")).alias("new")).alias("place")).unionByName(
        places.filter(initials).select("_row", F.struct("at", _other_initial(key, F.col("value")).alias("new")).alias("place")))
    by_row = replaced.groupBy("_row").agg(F.sort_array(F.collect_list("place"))["new"].alias("_new"))
    text = F.array_join(F.transform("_parts", lambda part, i: F.concat(part, F.coalesce(F.get("_new", i), F.lit("")))), "")
    changed = found.join(by_row, "_row").withColumn("_parts", F.split("text", F.col("_pattern"), -1)).withColumn("text", text)
    return changed.select(*columns, F.size("_new").alias("n_entities")).unionByName(docs.filter(~has).withColumn("n_entities", F.lit(0)))


def surrogates_job(spark: SparkSession, data_dir: str, key: str = "example key") -> DataFrame:
    """All documents with personal data replaced.  Pass a secret ``key`` for data that leaves the house."""
    return replace_entities(read_table(spark, data_dir, "documents").select("doc_id", "text"), key)
