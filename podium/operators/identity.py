"""Identity resolution: bio records of one person filed under different ids.

Records are blocked on a match key built from the name, the birth year and
the country code: the name is lower-cased, its accented Latin letters folded
to plain ones and reduced to first initial plus last name, so 'J. Smith' and
'John Smith' share a key. Records sharing a key form one entity; the entity
takes its smallest athlete_id. Each key is one aggregation group, so the job
never builds pairs of records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accented Latin letters and the plain letters they fold to, position by
# position.
ACCENTED = "àáâãäåāăąçćčďèéêëēėęěìíîïīįıľłñńňòóôõöøōőŕřśšşťùúûüūůűųýÿžźż"
PLAIN = "aaaaaaaaacccdeeeeeeeeiiiiiiillnnnoooooooorrssstuuuuuuuuyyzzz"


def folded_name(name: str | Column) -> Column:
    """Lower-case letters and spaces only, accents folded."""
    col = F.col(name) if isinstance(name, str) else name
    lowered = F.translate(F.lower(col), ACCENTED, PLAIN)
    lowered = F.regexp_replace(lowered, "[æ]", "ae")
    lowered = F.regexp_replace(lowered, "[ß]", "ss")
    letters = F.regexp_replace(lowered, r"[^a-z\s]", " ")
    return F.trim(F.regexp_replace(letters, r"\s+", " "))


def name_key(name: str | Column) -> Column:
    """First initial and last name of the folded name, NULL without both."""
    parts = F.split(folded_name(name), " ")
    first = F.substring(parts.getItem(0), 1, 1)
    last = F.element_at(parts, -1)
    return F.when((F.size(parts) >= 2) & (F.length(first) > 0), F.concat_ws(" ", first, last))


def birth_year(born: str | Column) -> Column:
    """The four-digit year in a birth text ('14 August 1914', '1914-08-14', 'c. 1914')."""
    col = F.col(born) if isinstance(born, str) else born
    year = F.regexp_extract(col, r"(\d{4})", 1)
    return F.when(year != "", year.cast("int"))


def match_keys(bio: DataFrame) -> DataFrame:
    """Distinct (athlete_id, name, born, country_noc) with their match key."""
    records = bio.select("athlete_id", "name", "born", "country_noc").distinct()
    return records.withColumns(
        {"_name_key": name_key("name"), "_year": birth_year("born")}
    ).filter(F.col("_name_key").isNotNull() & F.col("_year").isNotNull() & F.col("country_noc").isNotNull())


def linked_records(bio: DataFrame) -> DataFrame:
    """Records whose match key is shared by two or more athlete ids, with the
    entity id (smallest id of the key) and the number of ids linked."""
    keyed = match_keys(bio)
    key = ["_name_key", "_year", "country_noc"]
    entities = (
        keyed.groupBy(*key)
        .agg(F.min("athlete_id").alias("entity_id"), F.countDistinct("athlete_id").alias("n_ids"))
        .filter(F.col("n_ids") >= 2)
    )
    joined = keyed.join(entities, key)
    return joined.select(
        "entity_id",
        "athlete_id",
        "name",
        "born",
        "country_noc",
        F.col("_name_key").alias("name_key"),
        F.col("_year").alias("birth_year"),
        F.col("n_ids").cast("long"),
    )
