"""Names of people and streets in texts, by a random field over kinds of words.

Reading starts where a name could be: at capitalised words in a row, and at
cues such as titles, greetings and words for streets.  The field sees each
word there as a kind (given name, initial, street word, any capitalised word)
and small words as themselves, so it carries over to names it never saw.
Capitalised words alone are no name; what people do or what is done with them
("asked", "lives in") makes one of any two, and so does a known given name,
unless a word for a thing follows it.
"""

from __future__ import annotations

import random
import re
import zlib
from functools import lru_cache

import numpy as np

from orderlake.llm.chains import ChainField, padded

NAMED = ("none", "name", "street")
N_FEATURES = 1 << 14
MAX_CHAIN = 64

GIVEN = frozenset("""aaron adam ahmed aisha alan alejandro alex alexander alice alicia ali amanda amir amy ana andrea andreas andrew
    angela anita anja ann anna anne antoine antonio anton arjun arthur astrid barbara beatriz ben benjamin bernard bernd birgit bob
    brian bruno camille carl carla carlos carmen carol caroline catherine cecilia charles charlotte chen chloe chris christian
    christina christine christopher claire clara claudia colin cristina daniel daniela david deborah denis dennis diana diego dieter
    dmitri donald donna dorothy edward elena elias elizabeth ella emily emma eric erik ernst esther eva fatima felix fernando
    fiona florian franck francisco frank franz fred frederic friedrich gabriel gabriela george gerald gerhard gisela giulia gloria
    grace greta guillaume gustavo hanna hannah hans harry hassan heather heidi heike heinz helen helena helga henri henry hiroshi
    ian ibrahim ines ingrid irene isabel isabelle ivan jack jacob jacques jakob james jan jane janet javier jean jeff jennifer
    jens jeremy jessica jim joan joanna joao joe johan johann johanna john jonas jonathan jorge jose josé joseph joshua juan judith
    julia julian julie juliette jürgen karen karin karl katharina katherine kathleen keith kenji kevin klaus kumar kurt lars laura
    lauren laurent lea lena leo leon lina linda lisa liu louis louise luca lucas lucia lucie luis luisa lukas magdalena manuel marc
    marco margaret maria maría marie mario marion markus marta martha martin martina mary mateo mathieu matthew matthias maurice
    max maya mehmet melissa michael michel michelle miguel mike mohamed mohammed monica monika monique nadia nancy natalia natalie
    nathan nicholas nicolas nicole nina nora olaf oliver olga olivia omar oscar otto pablo pamela pascal patricia patrick paul paula
    pedro peter petra philip philippe pierre priya rachel rafael rahul ralf raul rebecca renate richard robert roberto roger roland
    ronald rosa ruth ryan sabine samuel sandra sara sarah scott sebastian sergio sharon silvia simon sofia sonia sophia sophie stefan
    stefanie stephanie stephen steve steven susan susanne sven sylvie tanja teresa theresa thomas thierry tim timothy tom tomas tony
    ulrich ursula uwe valentina valerie vera veronica victor vincent virginia vladimir walter wei werner william wolfgang xavier
    yuki yusuf yves yvonne zoe""".split())
TITLES = frozenset("mr mrs ms miss dr prof professor herr frau señor señora sr sra mme monsieur madame mlle".split())
STREETS = frozenset("""street road avenue lane drive boulevard court terrace crescent close way square st rd ave blvd ln dr rue
    chemin impasse allée quai calle avenida plaza paseo carrera""".split())
STREET_END = ("straße", "strasse", "gasse", "allee", "weg", "platz", "damm")
# What is often called after a person.
THINGS = frozenset("""university college school hospital station park lake river bridge airport island museum award prize church
    cathedral library hall stadium tower foundation institute center centre company inc ltd gmbh theorem day cup bay mountain
    county city house hotel union license service services support team department office desk store shop group bank press news
    value language method function model network layer filter test error rule set list table code data file system server library
    plus pro phone period game show party club league act street journal""".split())
# How words for things end, in several languages; few family names do.
THING_END = ("ing", "tion", "sion", "ment", "age", "ity", "ness", "ware", "izer", "iser", "ance", "ence", "ism", "logy", "ics", "heit",
             "keit", "ung", "ción", "dad")
# Capitalised at the start of a sentence, these still say what follows.
CUES = frozenset("dear regards sincerely name address the in on by der die das le la el contact ask call tell email thank meet".split())

UPPER = "".join(re.escape(chr(c)) for c in range(0x530) if chr(c).isupper())
PLACE = re.compile(
    rf"(?<!\w)(?:[{UPPER}][\w'’-]{{0,40}}+\x20[{UPPER}]|(?:[{UPPER}]|Dr|Mrs?|Ms|Prof|Sra?)\.\x20?[{UPPER}]|[{UPPER}]\w{{0,40}}(?<=straße|trasse)\b|[{UPPER}]\w{{1,40}}(?:weg|platz|gasse|allee|damm)\x20[0-9]"
    r"|(?:name\x20is|named|name:|heiße|llamo|appelle|Dear|Sincerely,|regards,|Regards,|rue|chemin|impasse|calle|avenida|plaza|quai)"
    rf"\s(?:(?:de|du|des|del|la|las|los)\x20){{0,2}}[{UPPER}])")
WORD = re.compile(r"\w+|[^\w \t]")

# Sentences made up for training: N is a name, G a given name, L a family name that a cue makes known, T a title,
# S a street with its number, R one without, X capitalised words that are neither, W one such word,
# O a thing or an office.
PATTERNS = """
My name is N and I live in W.|My name is G.|my name is L L , I am new here|Her name is G , not W.|I met N in W last year.
Please contact N for details.|Please contact O for details.|N wrote to us on W.|O wrote to us on W.|Yesterday N and N came to X.
Dear N ,|Dear T L ,|Dear G ,|Dear X ,|Best regards, N|Kind regards , L L|Regards, N|Sincerely, L L|Signed by N , X|T L will see you now.
T L L was there.|We asked T N about it.|The patient , N , was born in W.|Name: L L|Name: N|name : N , phone :|by N|by X
Ich heiße N und wohne in W.|Ich heiße L L.|Herr L kommt aus W.|Frau N hat W gekauft.|Me llamo L L y vivo en W.|Me llamo N|Je m'appelle N.
Je m'appelle L L et j'habite à W.|N est venu à W.|N ha llegado a X.|Gestern war N in X.|She lives at S in W.|He lives at S , W.
I live on R.|They moved to R last year.|Send it to N , S , W.|Address: S , X|address : S|Er wohnt in der S in W.|Wir wohnen S , W
Elle habite S à W.|Vive en S , W.|Our office is at S.|N lives at S.|Ship to S.|Walk along R to X.|Sie wohnt in der R.
X is in W.|The X of W was founded by X.|In X the X said so.|X and X signed it.|W X W is a X.|Licensed under the X , version 3.
G X is closed.|The G X opened in W.|We visited G X.|G was here.|W , W and X.|On W X won.|It is X.|The X|X|W W W W W|X X X X X
Der W und die W in X.|Die W der W ist W.|Le W de la W.|El W de los W.|W. W W W.|W said that W was X.|Version 2 of X came on W 5.
In 2019 X sold 12 W.|On 5 W 2020 X opened.|12 W W were sold.|The way to X.|W Street Journal reports|W Road Show 2020|300 X in W|N's book
the book of N is new|N , N and N agreed.|- N|N (W)|" I know , " said N .|said X .|thanks to N !|thanks to X !|call N today|I am N from W
T L called.|T L saw the W.|I spoke to T L and T L.|T L and T L left|ask T L or T L|W. W abcde abcde.|abcde abcde. W. W abcde , abcde W.
abcde. W. abcde|W abcde abcde. W abcde , abcde. W|abcde W W abcde abcde|W abcde W. W. W abcde|abcde abcde N abcde abcde|N abcde abcde , abcde
Contact L L today.|contact L L at W|Contact O today.|contact O at W|Ask L L about it.|Ask O about it.|ask L L|Call L L now.|Call O now.|Tell L L that
L L lives in W.|L L lives near X.|L L works at the O.|L L works at the abcde.|L L said abcde.|L L said that W abcde.
Licensed under CC BY 4 . 0|Licensed under CC BY - CC 4 . 0|under CC BY - CC 4 . 0 abcde|the CC W abcde|CC W W abcde|W W was abcde.|W W was abcde abcde W.|W W works for abcde.|W W works in abcde abcde.|O works in W.|L L was born in W.|L L , who lives in W , left|I met L L in W.
I met L L yesterday.|we spoke to L L about it|we spoke to O about it|L L told us that|O told us that|Email L L today.|Email O today.|my friend L L
my colleague L L said|my wife L L and I|Thank L L for it.|G O is abcde.|Use G O here.|the G O abcde|We use G O in X.|a G O abcde|G O|with G O and G O
G O abcde abcde|abcde G O abcde|abcde abcde G O.|apply G O to the abcde|in G O , abcde|The G O is abcde|G O lives in W|O lives in W
abcde abcde. A. W abcde abcde|abcde. A. W , abcde abcde.|W. A. W. A. W abcde|abcde B. W abcde|W W. A. W abcde
""".strip().replace("\n", "|").split("|")
PARTS = re.compile(r"\b[NGLTSRXWO]\b|'s|\w+|[^\w \t]")
# Small words that the patterns teach the use of; all others are alike.
SMALL = frozenset(word for pattern in PATTERNS for word in PARTS.findall(pattern) if word.islower()) - {"abcde"}


def _kind(word: str) -> str:
    """What the field sees of a word."""
    low = word.lower()
    if word[0].isdigit():
        return "9" if len(word) < 6 else "99"
    if not word[0].isupper():
        return f"s{low}" if low in STREETS else low if low in SMALL or not word[0].isalpha() else "a"
    if low in TITLES:
        return "Dr" if low == "dr" else "T"  # a doctor or a drive
    for name, words in (("G", GIVEN), ("S", STREETS), ("X", THINGS)):
        if low in words:
            return name
    if low.endswith(STREET_END) and len(low) > 6:
        return "D"
    if len(word) > 1 and word.isupper():
        return "C"
    if low in CUES:
        return f"A{low}"
    if low.endswith(THING_END) and len(low) > 5:
        return "X"
    return "I" if len(word) == 1 else "A"


@lru_cache(1 << 16)
def _features(a: str, b: str, c: str, d: str, e: str) -> tuple[int, ...]:
    """Feature numbers of a word of kind c between two on each side."""
    names = (f"0{c}", f"1{b}", f"2{d}", f"3{a} {b}", f"4{d} {e}", f"5{b} {c}", f"6{c} {d}", f"7{b} {c} {d}", f"8{a} {b} {c}", f"9{c} {d} {e}")
    return tuple(zlib.crc32(name.encode("utf-8", "replace")) % N_FEATURES for name in names)


def _chain(words: list[str]) -> list[tuple[int, ...]]:
    kinds = ["", "", *map(_kind, words), "", ""]
    return [_features(*kinds[i:i + 5]) for i in range(len(words))]


def _examples(times: int = 12) -> list[tuple[list[str], list[int]]]:
    """Words and labels of the patterns, filled in several ways."""
    draw = random.Random(5)
    given, things = sorted(GIVEN), sorted(THINGS)
    plain = lambda: "Abcde"  # the field sees no more of it than a capital
    street = lambda: draw.choice([["Abcde", "Street"], ["Abcde", "Road"], ["Abcde", "Abcde", "Avenue"], ["Abcdestraße"], ["rue", "Abcde"],
                                  ["rue", "de", "la", "Abcde"], ["Calle", "Abcde"], ["calle", "de", "Abcde"], [draw.choice(given).title(), "Street"],
                                  ["rue", draw.choice(given).title(), "Abcde"], ["Abcde", "St"], ["Abcde", "Lane"], ["Abcde", "Dr"]])
    made = []
    for pattern in PATTERNS * times:
        words, labels = [], []
        cued = re.search(r"\b[GLT]\b", pattern)  # small words make these a name
        for part in PARTS.findall(pattern):
            label = 0
            if part == "N":
                first = draw.choice(given).title()
                new = draw.choice([[first, plain()]] * 5 + [[first, "B", ".", plain()], [first, "-", draw.choice(given).title(), plain()],
                                   [first, draw.choice(given).title()], [first, plain(), "-", plain()], [first, "O", "'", plain()],
                                   [first, "van", plain()], [first, "de", "la", plain()], [first, "von", plain()], [first, plain(), plain()]])
                label = 1
            elif part == "G":
                new = [draw.choice(given).title()]
                label = int(bool(re.search(r"(?i)name is G|Dear G", pattern)))
            elif part == "L":
                new, label = [plain()], 1
            elif part == "T":
                new = [draw.choice(["Mr", "Mrs", "Dr", "Dr", "Herr", "Frau"])] + draw.choice([[], ["."]])
            elif part in "SR":
                new, label = street(), 2
                if part == "S":
                    number = str(draw.randrange(1, 999))
                    german = new[0].endswith("straße") or new[0].lower() == "calle"
                    new = [*new, number] if german else [number, *new]
            elif part == "X":
                new = draw.choice([[plain(), plain()]] * 3 + [[plain(), plain(), plain()], [plain(), draw.choice(things).title()],
                                                          [draw.choice(given).title(), plain(), draw.choice(things).title()]])
                if pattern.find("G X") >= 0:
                    new = [draw.choice(things).title()]
            elif part == "O":
                new = [draw.choice(things).title()] if "G O" in pattern else [plain(), draw.choice(things).title()]
            elif part == "W":
                new = [plain()]
            else:
                new = ["abcde"] if part.islower() and not cued and draw.random() < 0.3 else WORD.findall(part)
            words += new
            labels += [label] * len(new)
        made.append((words, labels))
    return made


@lru_cache(1)
def train() -> ChainField:
    """Fit the field to the patterns."""
    made = _examples()
    bounds = np.concatenate([[0], np.cumsum([len(words) for words, _ in made])])
    tokens, sizes = padded(np.array([f for words, _ in made for f in _chain(words)]), bounds)
    marks = padded(np.array([k for _, labels in made for k in labels]), bounds)[0]
    return ChainField.fit(tokens, marks, sizes, N_FEATURES, len(NAMED), turns=60)


def _is_name(words: list[str], label: str) -> bool:
    """Whether a word is capitalised, for streets one besides "Street", and few are repeated, as in any name."""
    told = [w for w in words if len(w) > 1 and any(c.isupper() for c in w) and not (label == "street" and w.lower() in STREETS)]
    return bool(told) and 2 * len(set(words)) > len(words)


def _windows(text: str) -> list[tuple[int, int]]:
    """Where names could be, with some words around."""
    found: list[tuple[int, int]] = []
    for m in PLACE.finditer(text):
        start, end = max(0, m.start() - 30), min(len(text), m.end() + 60)
        if start:  # begin and end between words
            space = text.find(" ", start, m.start())
            start = space + 1 if space >= 0 else m.start()
        while end < len(text) and end < m.end() + 100 and text[end].isalnum():
            end += 1
        if found and start <= found[-1][1]:
            found[-1] = found[-1][0], max(end, found[-1][1])
        else:
            found.append((start, end))
    return found


def named_spans(texts: list[str], model: ChainField) -> list[list[tuple[int, int, int]]]:
    """(start, number in NAMED, end) of the names in each text, in order."""
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    owner, chains, features = [], [], []
    for i, text in enumerate(texts):
        for start, end in _windows(text):
            words = list(WORD.finditer(text, start, end))
            seen = _chain([m.group() for m in words])
            at = 0
            while at < len(words):
                to = min(at + MAX_CHAIN, len(words))
                # Long chains end before a small word or a sign, where no name is cut.
                while to < len(words) and to < at + 2 * MAX_CHAIN and words[to].group()[0].isupper():
                    to += 1
                owner.append(i)
                chains.append([m.span() for m in words[at:to]])
                features += seen[at:to]
                at = to
    if not chains:
        return out
    sizes = np.array([len(chain) for chain in chains])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    scores = model.scores(np.array(features))
    for size in np.unique(sizes):  # chains of one length need no padding
        same = np.flatnonzero(sizes == size)
        labels = model.decode(scores[bounds[same][:, None] + np.arange(size)], sizes[same])
        for k in np.flatnonzero(labels.any(axis=1)):
            chain, row, i = chains[same[k]], labels[k], owner[same[k]]
            edges = [0, *(np.flatnonzero(np.diff(row)) + 1).tolist(), int(size)]
            for at, to in zip(edges, edges[1:]):
                start, end = chain[at][0], chain[to - 1][1]
                while end > start and not texts[i][end - 1].isalnum():
                    end -= 1
                while end > start and not texts[i][start].isalnum():
                    start += 1
                if row[at] and _is_name(texts[i][start:end].split(), NAMED[row[at]]):
                    out[i].append((start, int(row[at]), end))
    return [sorted(spans) for spans in out]
