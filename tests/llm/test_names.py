"""Names that are hard to replace, in sentences made up for the tests."""

import re

import pytest

from saleslane.llm.surrogates import replace_personal_data


@pytest.fixture(scope="module")
def replaced(spark):
    def replace(*texts):
        rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        return [r["text"] for r in replace_personal_data(rows, "k").orderBy("doc_id").collect()]

    return replace


def test_one_surrogate_whatever_the_title(replaced):
    first, last, again, too = re.fullmatch(r"Dr\. (\w+) (\w+) spoke\. Mrs\. (\w+) (\w+) left\.", replaced("Dr. Ann Lee spoke. Mrs. Ann Lee left.")[0]).groups()
    assert (first, last) == (again, too) and first != "Ann" and last != "Lee"


def test_names_keep_their_script(replaced):
    russian, japanese, arabic = replaced("Mr. Иванов called.", "Dr. 山田 called.", "Dr. كريم ذهب.")
    assert re.fullmatch(r"Mr\. (?!Иванов)[А-Я][а-я]{5} called\.", russian)
    assert re.fullmatch(r"Dr\. (?!山田)[\u4e00-\u9fa5]{2} called\.", japanese)
    assert re.fullmatch(r"Dr\. (?!كريم)[\u0600-\u06ff]{4} ذهب\.", arabic)


def test_ordinary_words_stay(replaced):
    will, may = replaced("Mr. Will Long is here. Will he stay? Will Long said so.", "Mr. May left. May I go? It may be. Mr. May!")
    assert re.fullmatch(r"Mr\. (\w+) (\w+) is here\. Will he stay\? \1 \2 said so\.", will) and "Long" not in will
    assert re.fullmatch(r"Mr\. (?!May)(\w+) left\. May I go\? It may be\. Mr\. \1!", may)
