"""Summary statistics and audit samples by province."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverbook.functions.dates import total_months
from coverbook.functions.text import non_blank, numeric_code
from coverbook.operators.cleaning import drop_null_rows
from coverbook.operators.ranking import stratified_hash_sample
from coverbook.plans.masters.cleaning import clean_masters
from coverbook.schemas import AGE, INSURANCE_NUMBER, VALID_AGE_RANGE, PROVINCE, SEX
from coverbook.sources.inputs import InputTables


def summarize_demographics(persons: DataFrame, provinces: DataFrame) -> DataFrame:
    """Roll up row counts, counts by sex and mean age to ``province``, ``region`` and ``total``.

    Rows whose code is missing from the province lookup are grouped under a null province and region.
    """
    province_code = numeric_code(PROVINCE).alias("code")
    valid_age = F.when(F.col(AGE).between(*VALID_AGE_RANGE), F.col(AGE))
    province_stats = persons.groupBy(province_code).agg(
        F.count("*").alias("person_rows"),
        F.count_if(F.col(SEX) == "M").alias("male_rows"),
        F.count_if(F.col(SEX) == "F").alias("female_rows"),
        F.count(valid_age).alias("ages"),
        F.sum(valid_age).alias("years"),
    )
    province_lookup = provinces.groupBy(province_code)
    province_lookup = province_lookup.agg(
        F.min(PROVINCE).alias(PROVINCE), F.min_by("vung", PROVINCE).alias("vung")
    )
    with_region = province_stats.join(province_lookup, "code", "left")
    count_columns = ["person_rows", "male_rows", "female_rows"]
    metrics = [F.zeroifnull(F.sum(name)).alias(name) for name in count_columns]
    metrics.append(F.try_divide(F.sum("years"), F.sum("ages")).alias("mean_age"))
    level = (
        F.when(F.grouping(PROVINCE) == 0, "province").otherwise("region").alias("level")
    )
    grouped = with_region.groupingSets([["vung", PROVINCE], ["vung"]], "vung", PROVINCE)
    grand_total = with_region.agg(F.lit("total").alias("level"), *metrics)
    summary = grouped.agg(level, *metrics).unionByName(
        grand_total, allowMissingColumns=True
    )
    return summary.select("level", "vung", PROVINCE, *count_columns, "mean_age")


def summarize_coverage_by_province(masters: DataFrame, persons: DataFrame) -> DataFrame:
    """Compute master and arrears counts, and mean and exact median coverage months, per province.

    Each master record is assigned the lowest province code among its matching person rows. The
    median comes from a histogram, so no task has to hold all the values of a large province.
    """
    provinces_by_number = drop_null_rows(
        _select_number_and_province(persons), [INSURANCE_NUMBER]
    ).groupBy(INSURANCE_NUMBER)
    with_province = masters.join(
        provinces_by_number.agg(F.min(PROVINCE).alias(PROVINCE)),
        INSURANCE_NUMBER,
        "left",
    )
    histogram = with_province.groupBy(
        PROVINCE, total_months("tg_bhxh").alias("months")
    ).agg(
        F.count("*").alias("masters"),
        F.count_if(F.greatest("nam_no_bhxh", "thang_no_bhxh") > 0).alias("in_arrears"),
    )
    months = F.col("months").cast("double")
    weight = F.when(F.isnotnull("months"), F.col("masters"))
    province_window = Window.partitionBy(PROVINCE)
    # Positive when the cumulative count exceeds half of the total, and zero at exactly half.
    midpoint_offset = 2 * F.sum(weight).over(province_window.orderBy("months")) - F.sum(
        weight
    ).over(province_window)
    lower_median = F.min(F.when(F.col("lead") >= 0, months))
    upper_median = F.min(F.when(F.col("lead") > 0, months))
    return (
        histogram.withColumn("lead", midpoint_offset)
        .groupBy(PROVINCE)
        .agg(
            F.sum("masters").alias("master_count"),
            F.sum("in_arrears").alias("in_arrears"),
            (F.sum(months * weight) / F.sum(weight)).alias("mean_months"),
            ((lower_median + upper_median) / 2).alias("median_months"),
        )
    )


def select_audit_sample(persons: DataFrame, one_in: int) -> DataFrame:
    """Sample one in ``one_in`` insurance numbers per province, reproducibly across runs and clusters."""
    population = drop_null_rows(
        _select_number_and_province(persons), [INSURANCE_NUMBER]
    )
    sample = stratified_hash_sample(population, PROVINCE, INSURANCE_NUMBER, one_in)
    return sample.withColumn("draw_no", F.col("draw_no").cast("int"))


def province_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report insured person counts, counts by sex and mean age by province, by region and overall."""
    inputs = InputTables(spark, data_dir)
    return summarize_demographics(inputs.persons(), inputs.provinces())


def coverage_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report social insurance coverage duration and arrears per province from the master records."""
    return summarize_coverage_by_province(
        clean_masters(spark, data_dir), InputTables(spark, data_dir).persons()
    )


def province_audit_sample(
    spark: SparkSession, data_dir: str, one_in: int = 20
) -> DataFrame:
    """Select a deterministic audit sample of persons' insurance numbers, stratified by province."""
    return select_audit_sample(InputTables(spark, data_dir).persons(), one_in)


def _select_number_and_province(persons: DataFrame) -> DataFrame:
    return persons.select(
        non_blank(INSURANCE_NUMBER).alias(INSURANCE_NUMBER),
        numeric_code(PROVINCE).alias(PROVINCE),
    )
