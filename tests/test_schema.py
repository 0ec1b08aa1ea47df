import pytest

from panelkit.operators.schema import (
    MissingColumnsError,
    NameClashError,
    conform_columns,
    require_columns,
)


def _names(spark, header, append_missing=True):
    df = spark.createDataFrame([tuple("x" for _ in header)], ", ".join(f"`{h}` string" for h in header))
    return conform_columns(df, append_missing=append_missing).columns


def test_synonyms_and_vaccination_choice(spark):
    assert _names(spark, [" Country ", "Fecha", "POP", "Nuevos Casos", "total_vaccinations"]) == [
        "location", "date", "population", "new_cases", "people_vaccinated"]


def test_losing_synonym_keeps_its_name_and_missing_columns_are_appended(spark):
    assert _names(spark, ["country", "entity", "date"]) == [
        "country", "location", "date", "population", "new_cases", "people_vaccinated"]


def test_first_vaccination_alternative_is_renamed(spark):
    assert _names(spark, ["location", "date", "vaccinations", "people_fully_vaccinated"]) == [
        "location", "date", "vaccinations", "people_vaccinated", "population", "new_cases"]


def test_names_that_collide_once_normalised_are_an_error(spark):
    with pytest.raises(NameClashError):
        _names(spark, ["New Cases", "new_cases", "location", "date"])
    with pytest.raises(NameClashError):
        _names(spark, ["Date", "date ", "location"])


def test_required_columns_are_checked_after_renaming(spark):
    df = spark.createDataFrame([("a", "b")], "entity string, fecha string")
    with pytest.raises(MissingColumnsError) as err:
        require_columns(conform_columns(df, append_missing=False))
    assert err.value.missing == ["new_cases", "population"]
    assert "new_cases, population" in str(err.value)
