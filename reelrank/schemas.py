"""Layouts of the catalog dump tables.

Each dump is a table of raw lines.  A ``DumpSpec`` records the positional fields of one dump,
which of them are comma-separated lists, and the value the literal reading gives a field that a
short line lacks.
"""

from __future__ import annotations

from dataclasses import dataclass

TITLES = "title_basics"
RATINGS = "title_ratings"
CREW = "title_crew"
PEOPLE = "name_basics"
DAILY = "ratings_daily"

# First field of a header line in any dump.
HEADER_IDS = ("tconst", "nconst")

# How the dumps mark a missing value.
NULL_MARKER = "\\N"


@dataclass(frozen=True)
class DumpSpec:
    table: str
    fields: tuple[str, ...]
    list_fields: tuple[str, ...] = ()
    # List fields the literal reading wraps whole as a one-element list (crew lists stay text).
    wrapped_fields: tuple[str, ...] = ()
    # Fields parsed as numbers in the typed table: name -> Spark type.
    numeric_fields: tuple[tuple[str, str], ...] = ()

    @property
    def field_count(self) -> int:
        return len(self.fields)

    @property
    def id_field(self) -> str:
        return self.fields[0]

    def numeric_type(self, name: str) -> str | None:
        return dict(self.numeric_fields).get(name)


TITLE_SPEC = DumpSpec(
    TITLES,
    ("title_id", "title_type", "primary_title", "original_title", "is_adult",
     "start_year", "end_year", "runtime_minutes", "genres"),
    list_fields=("genres",),
    wrapped_fields=("genres",),
)
RATING_SPEC = DumpSpec(
    RATINGS,
    ("title_id", "average_rating", "num_votes"),
    numeric_fields=(("average_rating", "double"), ("num_votes", "int")),
)
CREW_SPEC = DumpSpec(CREW, ("title_id", "directors", "writers"),
                     list_fields=("directors", "writers"))
PEOPLE_SPEC = DumpSpec(
    PEOPLE,
    ("person_id", "name", "birth_year", "death_year", "professions", "known_for"),
    list_fields=("professions", "known_for"),
    wrapped_fields=("professions", "known_for"),
)

SPECS = {s.table: s for s in (TITLE_SPEC, RATING_SPEC, CREW_SPEC, PEOPLE_SPEC)}
DUMP_TABLES = (TITLES, RATINGS, CREW, PEOPLE)
