import random
import re
from collections import Counter

from reelrank.llm import quality as q


def statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            n < 10 or 100 * len(repeated) > 20 * n)


def test_statistics_equal_brute_force_and_junk_is_rejected(spark, tables):
    rng = random.Random(4)
    vocabulary = ["the", "rain", "né", "window", "of", "garden", "a", "quiet", "strand", "🙂x"]
    def say(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" "] * 8 + ["\n", "\t "]) for _ in range(n))
    texts = [say(rng.randrange(0, 400)) for _ in range(300)]
    texts += ["a b c d e " * 5, "x y z\n" * 9, None, "", " \n\t", "\n\na\n\na ", "a\x85b\x0bc " * 4, "one two three four five six " + say(60) * 2, "w " * 60_000]
    junk = [" ".join(rng.choice(vocabulary) + "#$%|*&" for _ in range(200)) for _ in range(3)]
    texts += junk
    docs = [(i, t, rng.choice(["en", None]), "s", 1) for i, t in enumerate(texts)] + [(5, texts[5], "en", "s", 1)]
    docs.append((999, "a text alone in its group with more than ten words in it", "xx", "t", 1))
    rows = q.document_quality(spark, tables(documents=(docs, "doc_id long, text string, lang string, source string, n_words int"))).collect()
    assert Counter(tuple(r)[:7] for r in rows) == Counter((i, *statistics(t)) for i, t, *_ in docs)
    kept = {r.doc_id: r.kept for r in rows}
    assert not any(kept[i] for i, t in enumerate(texts) if t in junk)
    clean = [i for i, t in enumerate(texts[:300]) if not statistics(t)[-1]]
    assert sum(kept[i] for i in clean) >= len(clean) - 1 and kept[999]


def test_empty_table(spark, tables):
    folder = tables(documents=([], "doc_id long, text string, lang string, source string"))
    assert q.document_quality(spark, folder).count() == 0
