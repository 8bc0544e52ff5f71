"""Schema of the weather API's monthly responses. The API sends every leaf as text."""

from pyspark.sql.types import ArrayType, StringType, StructField, StructType


def _values() -> ArrayType:
    return ArrayType(StructType([StructField("value", StringType())]))


WEATHER_RESPONSE_SCHEMA = StructType(
    [
        StructField(
            "data",
            StructType(
                [
                    StructField(
                        "nearest_area",
                        ArrayType(
                            StructType(
                                [
                                    StructField("region", _values()),
                                    StructField("latitude", StringType()),
                                    StructField("longitude", StringType()),
                                ]
                            )
                        ),
                    ),
                    StructField(
                        "weather",
                        ArrayType(
                            StructType(
                                [
                                    StructField("date", StringType()),
                                    StructField("maxtempC", StringType()),
                                    StructField("mintempC", StringType()),
                                    StructField("avgtempC", StringType()),
                                    StructField("sunHour", StringType()),
                                    StructField(
                                        "astronomy",
                                        ArrayType(
                                            StructType(
                                                [
                                                    StructField("sunrise", StringType()),
                                                    StructField("sunset", StringType()),
                                                ]
                                            )
                                        ),
                                    ),
                                    StructField(
                                        "hourly",
                                        ArrayType(
                                            StructType(
                                                [
                                                    StructField("precipMM", StringType()),
                                                    StructField("humidity", StringType()),
                                                    StructField("lang_ko", _values()),
                                                    StructField("weatherIconUrl", _values()),
                                                ]
                                            )
                                        ),
                                    ),
                                ]
                            )
                        ),
                    ),
                ]
            ),
        )
    ]
)
