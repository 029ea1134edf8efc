"""A small hand-made catalog (invented titles and people) with known report results."""

T = "\t"


def tab(*fields):
    return T.join(fields)


TITLES = [
    tab("tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear", "endYear",
        "runtimeMinutes", "genres"),
    tab("tt0000001", "movie", "Alpha", "Alpha", "0", "1990", "\\N", "100", "Drama,Crime"),
    tab("tt0000002", "movie", "Beta, Part Two", "Beta II", "0", "1995", "\\N", "110", "Comedy"),
    tab("tt0000003", "movie", "Gamma", "Gamma", "1", "2000", "\\N", "\\N", "\\N"),
    tab("tt0000004", "movie", "Delta", "Delta", "0", "2005", "\\N", "95", "Action"),
    tab("tt0000005", "movie", "Epsilon", "Epsilon", "0", "2010", "\\N", "90", "Drama"),
    tab("tt0000006", "short", "Zeta", "Zeta", "0", "2015", "\\N", "9", "Short"),
    tab("tt0000007", "movie", "Eta"),
]
RATINGS = [
    tab("tconst", "averageRating", "numVotes"),
    tab("tt0000001", "9.0", "100"),
    tab("tt0000002", "7.0", "600"),
    tab("tt0000003", "7.0", "200"),
    tab("tt0000004", "5.0", "100"),
    tab("tt0000005", "9.9", "50"),
    tab("tt0000006", "8.0", "5000"),
    tab("tt0000007", "6.0"),
]
CREW = [
    tab("tconst", "directors", "writers"),
    tab("tt0000001", "nm0000001", "nm0000002,nm0000003"),
    tab("tt0000002", "nm0000001,nm0000003", "nm0000002"),
    tab("tt0000003", "nm0000003", "nm0000004"),
]
PEOPLE = [
    tab("nconst", "primaryName", "birthYear", "deathYear", "primaryProfession", "knownForTitles"),
    tab("nm0000001", "Ann Ash", "1950", "\\N", "director", "tt0000001,tt0000002"),
    tab("nm0000002", "Bo Birch", "1960", "\\N", "writer,actor", "tt0000001,tt0000005,tt0000006"),
    tab("nm0000003", "Cy Cedar", "1970", "\\N", "director", "tt00000031"),
]

ALL = dict(title_basics=TITLES, title_ratings=RATINGS, title_crew=CREW, name_basics=PEOPLE)

CODED_REPORT = [
    (1, "Beta", "", "Ann Ash", None, "No", "", "", "[]", 7.0, 600, "", "Alpha"),
    (3, "Gamma", "Gamma", "Cy Cedar", None, "Yes", "2000", "\\N", "[\\N]", 7.0, 200, "", "Gamma"),
    (4, "Alpha", "Alpha", "Ann Ash", "Bo Birch", "No", "1990", "100", "[Drama]", 9.0, 100, "",
     "Alpha"),
]
DOCUMENTED_REPORT = [
    (1, "Beta, Part Two", "Beta II", "Ann Ash , Cy Cedar", "Bo Birch", "No", "1995", "110",
     "[Comedy]", 7.0, 600, "Alpha , Epsilon", "Alpha , Beta, Part Two"),
    (2, "Gamma", "Gamma", "Cy Cedar", None, "Yes", "2000", None, "[]", 7.0, 200, "", ""),
    (3, "Alpha", "Alpha", "Ann Ash", "Bo Birch , Cy Cedar", "No", "1990", "100", "[Drama,Crime]",
     9.0, 100, "Alpha , Epsilon", "Alpha , Beta, Part Two"),
    (4, "Delta", "Delta", None, None, "No", "2005", "95", "[Action]", 5.0, 100, "", ""),
]
