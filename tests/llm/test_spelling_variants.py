"""Near words, forms and roots against brute force."""

import itertools
import random
import re
from collections import Counter

from tests.llm.helpers import documents
from wordtide.llm import spelling_variants


def one_slip(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at:] == b[at + 1 :] or a[at + 1 :] == b[at + 1 :] and len(a) == len(b))


def expected(texts):
    runs = [re.sub("[A-Z]", lambda x: x[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    n = {w: c for w, c in Counter(runs).items() if len(w) >= 6 and c >= 5}
    near = {w: [] for w in n}
    for a, b in itertools.combinations(n, 2):
        if one_slip(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: f for w, f in form.items() if n[f] >= 5 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in n}


def changed(rng, word):
    at, letter = rng.randrange(len(word)), rng.choice("abé")
    return rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])


def test_variants_equal_brute_force(spark):
    rng, texts = random.Random(5), [None, "", "12 3", "Éclair éclair"]
    for _ in range(120):
        word, times = "".join(rng.choices("abcdeé" if rng.random() < 0.7 else "ab", k=rng.randrange(5, 12))), rng.randrange(200, 900)
        while times:
            texts.append(f"{word}, {word.title()}-" * times)
            word, times = changed(rng, word), times // rng.randrange(3, 9)
            if len(word) < 5:
                break
    rows = {tuple(r) for r in spelling_variants.group_variants(documents(spark, *texts)).collect()}
    want = expected(texts)
    assert rows == want
    assert any(form and root != form for _, form, root, *_ in want)


def test_no_frequent_words(spark):
    assert spelling_variants.group_variants(documents(spark, None, "a few words")).count() == 0
