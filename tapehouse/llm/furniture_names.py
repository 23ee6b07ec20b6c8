"""Classify HTML elements as boilerplate or article content from their class, id and aria-label attributes.

The result is only a heuristic: "sidebar-right" may be a sidebar or a layout wrapper around the whole page, and
"related-work" is an ordinary content section.
"""

import re
from collections.abc import Mapping
from enum import IntEnum

# Keyword sets, in order: unambiguous boilerplate, boilerplate that may also be a topic, generic UI components,
# and position or style modifiers.
_STRONG_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement breadcrumb breadcrumbs comment commentlist comments masthead navbar "
    "newsletter pagination popup promo replies signup sponsored subscribe".split()
)
_BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | frozenset(
    "advertising banner consent cookie cookies footer gdpr header menu modal nav navigation notice related share "
    "sharing sidebar social sponsor toolbar widget".split()
)
_COMPONENT_WORDS = frozenset(
    "area articles bar block body box buttons col column container content form holder icons info inner item items "
    "links list main message news outer panel policy posts reading section slot stories text thread tools unit wrap "
    "wrapper".split()
)
_MODIFIER_WORDS = frozenset(
    "active bottom closed dark enabled fixed full layout left light open right sticky style top transparent".split()
)
# Matches names that describe an element's context, state or topic, such as "has-sidebar" and "comments-open".
_DESCRIPTIVE_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]|\bcomments[-_](?:open|closed)\b"
)
_SIDEBAR_PATTERN = re.compile(r"side[-_]?(?:bar|col|column|panel)\b", re.IGNORECASE)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class BoilerplateLevel(IntEnum):
    """How strongly a name indicates that an element is boilerplate."""

    NONE = 0
    # A boilerplate keyword only qualifies another word, as in "social-impact".
    TOPIC = 1
    # A boilerplate keyword is followed by a position or style modifier, as in "header-fixed".
    LAYOUT = 2
    # The name identifies the element itself as boilerplate, as in "site-footer" and "comment-body".
    NAMED = 3


def _classify_name(name: str) -> tuple[BoilerplateLevel, frozenset[str]]:
    words = [
        word.lower()
        for word in _WORD_PATTERN.findall(_SIDEBAR_PATTERN.sub("sidebar", name))
    ]
    keywords = _BOILERPLATE_WORDS.intersection(words)
    if not keywords or _DESCRIPTIVE_PATTERN.search(name):
        return BoilerplateLevel.NONE, frozenset()
    trailing_words = (
        set(
            words[
                max(index for index, word in enumerate(words) if word in keywords) + 1 :
            ]
        )
        - _COMPONENT_WORDS
    )
    if trailing_words and trailing_words <= _MODIFIER_WORDS:
        return BoilerplateLevel.LAYOUT, keywords
    return (
        BoilerplateLevel.TOPIC
        if trailing_words and not keywords & _STRONG_BOILERPLATE_WORDS
        else BoilerplateLevel.NAMED
    ), keywords


def classify_attributes(
    attributes: Mapping[str, str],
) -> tuple[BoilerplateLevel, frozenset[str]]:
    """Return the highest boilerplate level among an element's names, along with all matched keywords."""
    label_words = attributes.get("aria-label", "").split()
    names = [
        *attributes.get("class", "").split(),
        attributes.get("id", ""),
        *(label_words if len(label_words) <= 2 else ()),
    ]
    levels, keyword_sets = zip(*map(_classify_name, names))
    return max(levels), frozenset().union(*keyword_sets)
