"""Class weights that balance fraud and legit transactions during training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.schema import LABEL_COLUMN

WEIGHT_COLUMN = "class_weight"


@dataclass(frozen=True)
class ClassWeights:
    """Balanced weights, computed as total rows / (2 * class rows), so each class has half of the total weight.

    Every label other than `fraud_label`, including null, counts as legit.
    """

    n_legit: int
    n_fraud: int
    fraud_label: float = 1

    def __post_init__(self) -> None:
        missing_classes = [
            name
            for name, count in (("fraud", self.n_fraud), ("legit", self.n_legit))
            if count == 0
        ]
        if missing_classes:
            raise ValueError(
                f"the training rows hold no {' and no '.join(missing_classes)} transaction"
            )

    @classmethod
    def of(cls, train_df: DataFrame, fraud_label: float = 1) -> ClassWeights:
        """Count both classes in one pass. Raise a `ValueError` naming any missing class."""
        n_rows, n_fraud = train_df.agg(
            F.count("*"), F.count_if(F.col(LABEL_COLUMN) == fraud_label)
        ).first()
        return cls(n_rows - n_fraud, n_fraud, fraud_label)

    @property
    def n_rows(self) -> int:
        return self.n_legit + self.n_fraud

    @property
    def legit(self) -> float:
        return self.n_rows / (2 * self.n_legit)

    @property
    def fraud(self) -> float:
        return self.n_rows / (2 * self.n_fraud)

    def column(self) -> Column:
        return F.when(F.col(LABEL_COLUMN) == self.fraud_label, self.fraud).otherwise(
            self.legit
        )


def with_class_weight(train_df: DataFrame, fraud_label: float = 1) -> DataFrame:
    """Add a `class_weight` column that balances the classes in `train_df`."""
    return train_df.withColumn(
        WEIGHT_COLUMN, ClassWeights.of(train_df, fraud_label).column()
    )
