"""Synthetic PII training examples for unannotated corpora.

A synthetic entity or a hard negative is inserted into each clean corpus passage.
This teaches the model which formats the regex patterns miss and which numbers are not PII.
No value here belongs to a real person or account.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

from reelmill.llm.pii_patterns import Span, extract_digits, luhn_sum, find_pattern_spans
from reelmill.llm.pii_segments import NAME_CUES

Example = tuple[str, list[Span]]

# Template syntax: # is a digit, % a hex digit, ^ a base32 character and * any alphanumeric;
# {n} repeats them. ~ is a word, & a name, ! an octet and <a|b> a choice. «» encloses the entity.
ENTITY_TEMPLATES = {
    "email": (
        "«~<.|_|><~|##|>@~<|#><|.~>.<com|org|de>»",
        "«~<|.~|##> <[at]|(at)|{at}> ~ <[dot]|(dot)|{dot}> <com|org|net>»",
        "«~<|.~>< [at] |(at)| @ >~.<com|org|net>»",
    ),
    "ip": ("<||host >«!.!.!.!»",),
    "card": (
        "<||card >«<4|5>#{15}»",
        "«<4### #### #### ####|5###-####-####-####|4###.####.####.####>»",
    ),
    "phone": (
        "<||call |Tel: >«+<1|##> <(###) ###-####|### ### ####|## #### ####|#{10}>»",
        "<||call |phone: >«<(###) ###-####|###-###-####|###.###.####>»",
        "<Tel.|Tel:|phone|Phone:|call|fax|mobile:> «0<### #{6}|## ### ####|# ## ## ## ##>»",
    ),
    "national_id": ("<||SSN |SSN: >«###-##-####»",),
    "iban": (
        "<|IBAN |IBAN: >«<DE|FR|ES|AT>##"
        "<#{18}|#{20}| #### #### #### ####| #### #### #### #### ##>»",
    ),
    "secret": (
        "«<AKIA^{16}|AKIA^{16}|ghp_*{36}|sk-*{32}>»",
        "<password|passwd|pwd|secret|Password><=|: | = >«<%{18}|%{12}#|*{9}#|~##|&####>»",
        '<token|api_key|secret|apikey>< = |=|: >"«<%{40}|%{32}|*{24}#>»"',
    ),
    "birth_date": (
        "<born|born on|DOB|DOB:|birthday|birth:> «<##/##/19##|19##-##-##|##.##.19##>»",
    ),
    "address": ("«<#|##|###|####> <&|& &> <Street|Avenue|Road|Lane|Drive|Boulevard>»",),
    "person": tuple(f"<{'|'.join(NAME_CUES)}> «{name}»" for name in ("&", "& &")),
}
HARD_NEGATIVE_TEMPLATES = (
    "<Version |version |v|release |& >#.#<|.#|.##>",
    "<in|since|Copyright|&> <19|20>##<| & &>",
    "<on|dated|updated|~> <20##-##-##|##/##/20##|##.##.20##>",
    "<#|##|###|####|#{5}|#{6}|#{8}|#{10}|#{12}><||| &| & &>",
    "<$|€|><#,###.##|##.##|#,###,###|### ###>",
    "<page|Figure|section|chapter|&> <#|##|#.#|##-##|###-###>",
    "<##:##|##:##:##|#/#|####-####|# # #|## ## ##|#### ####>",
    "<ISBN 978-#-###-#{5}-#|order #{16}|#{16}|#{13}|#### #### #### ####|#{22}>",
    "<3##.!.!.!|!.!.!.9##|!.!.!|+#|+## ###>",
    "<commit %{40}|sha %{7}|md5 %{32}|%{8}-%{4}-%{4}-%{4}-%{12}>",
    "<~#|~##|&#|^^-##|^^ ^^-^^ #.#|@~|~@~|~ @ ##|~=##>",
    "<#|##|###|####> <& &|& & &>",
    "<& &, & #.#|& &, ~ #|& & ##>",
)

_ALPHABETS = {
    "#": string.digits,
    "%": string.digits + "abcdef",
    "^": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
}


def generate_synthetic_examples(
    passages: Sequence[str], count: int, seed: int = 0
) -> Iterator[Example]:
    """Yield ``count`` examples with one or two entities or hard negatives, cycling the passages."""
    rng = random.Random(seed)
    templates = [
        (kind, template)
        for kind, variants in ENTITY_TEMPLATES.items()
        for template in variants
    ]
    templates += [("", template) for template in HARD_NEGATIVE_TEMPLATES]
    for i, passage in enumerate(islice(cycle(passages or [""]), count)):
        words = passage.split() or [_random_word(rng) for _ in range(6)]
        insert_at = rng.randint(0, len(words))
        selected = [
            templates[i % len(templates)],
            *rng.sample(templates, rng.random() < 0.2),
        ]
        parts = [_fill_template(kind, template, rng) for kind, template in selected]
        yield _concat_examples(
            [
                (" ".join(words[:insert_at]), []),
                *parts,
                (" ".join(words[insert_at:]), []),
            ]
        )


def _fill_template(kind: str, template: str, rng: random.Random) -> Example:
    def fill_placeholder(match: re.Match) -> str:
        if match[1] in _ALPHABETS:
            return "".join(rng.choices(_ALPHABETS[match[1]], k=int(match[2] or 1)))
        word = _random_word(rng)
        return {"~": word, "&": word.title(), "!": str(rng.randrange(256))}[match[1]]

    variant = re.sub("<(.*?)>", lambda match: rng.choice(match[1].split("|")), template)
    while True:
        text = re.sub(r"([#%^*~&!])(?:\{(\d+)\})?", fill_placeholder, variant)
        if (
            kind == "card"
            and luhn_sum(extract_digits(text)) % 10
            or not kind
            and find_pattern_spans(text)
        ):
            continue
        spans = [Span(kind, text.index("«"), text.index("»") - 1)] if kind else []
        return re.sub("[«»]", "", text) + rng.choice(["", "", "", ".", ","]), spans


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))


def _concat_examples(parts: list[Example]) -> Example:
    text, spans = "", []
    for part, part_spans in parts:
        spans += [
            Span(kind, len(text) + start, len(text) + end)
            for kind, start, end in part_spans
        ]
        text += part + " " * bool(part)
    return text.rstrip(" "), spans
