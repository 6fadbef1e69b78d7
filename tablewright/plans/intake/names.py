"""Parse file names of the form customer.ddMMyy.ddMMyy.extension (first and last day covered)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.conditions import first_matching_label
from tablewright.functions.dates import parse_day_first

EXTENSIONS = ("xml", "csv", "json")


def target() -> Column:
    """Build a document's target path. It omits the end date, so two file names can collide."""
    return F.concat("first_day", F.lit("/"), "extension", F.lit("/"), "customer")


def parse_file_names(files: DataFrame) -> DataFrame:
    """Parse each valid file name into customer, first_day, extension and target columns.

    For invalid names, ``problem`` holds the first validation error. Dotfiles are filtered out.
    """
    parts = F.col("_pieces")
    customer, first_day, last_day, extension = (
        F.get(parts, index) for index in range(4)
    )
    start_date = parse_day_first(first_day)
    end_date = parse_day_first(last_day)
    validation_error = first_matching_label(
        {
            "wrong_pieces": F.size(parts) != 4,
            "bad_extension": ~extension.isin(*EXTENSIONS),
            "bad_date": start_date.isNull() | end_date.isNull(),
            "days_reversed": start_date > end_date,
        }
    )
    is_valid = F.col("problem").isNull()
    fields = {"customer": customer, "first_day": first_day, "extension": extension}
    return (
        files.filter(~F.col("file_name").startswith("."))
        .withColumn("_pieces", F.split("file_name", r"\."))
        .withColumn("problem", validation_error)
        .withColumns({name: F.when(is_valid, part) for name, part in fields.items()})
        .withColumn("target", target())
        .drop("_pieces")
    )
