"""Small documents made up for the tests, odd ones included."""

import random

WORDS = {
    "en": "the of and to in is was for that with on as by this from at or an it be".split(),
    "de": "der die das und ist nicht ein eine mit von auf für im dem den sich zu als auch".split(),
}


def text(seed: int, words: int, lang: str = "en") -> str:
    pick = random.Random(seed)
    endings = {"en": ["ing", "tion", "ly", "ed"], "de": ["ung", "heit", "lich", "schaft"]}[lang]
    return " ".join(pick.choice(WORDS[lang]) if pick.random() < 0.5
                    else "".join(pick.choice("bdfgklmnprst") + pick.choice("aeiou") for _ in range(pick.randint(1, 3))) + pick.choice(endings)
                    for _ in range(words))


def odd_texts() -> list[str | None]:
    """Null, empty and blank texts, single words, one very long word, repeated words, copies and mixed scripts."""
    shared = text(900, 60)
    return [None, "", " \n\t ", "word", "two words", "x" * 5000, "again " * 200, shared, shared, f"{text(1, 20)}\n{shared} {text(2, 30)}",
            "Été à Łódź 日本語 テキスト   ½ 🎉", "a  b\r\n c\x0bd", "<|endoftext|> it's 'sad' 12ab", text(3, 2000)]


def rows(texts: list[str | None]) -> list[tuple[int, str | None]]:
    return list(enumerate(texts))


SCHEMA = "doc_id bigint, text string"
