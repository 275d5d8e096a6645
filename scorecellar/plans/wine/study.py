"""Predictor definitions and hyperparameters for the wine study."""

from fractions import Fraction

from scorecellar.operators.recipes import Recipe, Term
from scorecellar.sources.tables import MEASUREMENTS

# Right-skewed measurements that the study log-transforms.
LONG_TAILED_FEATURES = (
    "fixed_acidity",
    "volatile_acidity",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "sulphates",
)

WHITE_INDICATOR = Term("white", "indicator", ("color", "red", "white"))
ALCOHOL_DENSITY = Term("alcohol_density", "product", ("alcohol", "density"))

LOG_RECIPE = Recipe.of(MEASUREMENTS, logged=LONG_TAILED_FEATURES)

# The classifiers use every measurement plus the color indicator.
ALL_PREDICTORS = LOG_RECIPE.plus(WHITE_INDICATOR)

# To avoid collinearity in the linear model, alcohol and density are replaced by their product,
# and free sulfur dioxide is dropped in favour of total sulfur dioxide.
LINEAR_PREDICTORS = ALL_PREDICTORS.plus(ALCOHOL_DENSITY).only(
    "fixed_acidity",
    "volatile_acidity",
    "residual_sugar",
    "chlorides",
    "sulphates",
    "citric_acid",
    "total_sulfur_dioxide",
    "ph",
    "alcohol_density",
    "white",
)

SEED = 2024
TEST_FRACTION = Fraction(1, 5)
BOOTSTRAP_RESAMPLES = 25
CORRELATION_THRESHOLD = 0.6
OUTLIER_Z_THRESHOLD = 3.0

KNN_FOLDS = 10
NEIGHBOR_GRID = tuple(range(5, 26, 2))
CHOSEN_NEIGHBORS = 7

COMPLEXITY_GRID = tuple(i / 240 for i in range(25))
CHOSEN_COMPLEXITY = 1 / 240

FOREST_FOLDS = 5
FOREST_TREES = 150
SPLIT_CANDIDATES = 3
MIN_NODE_SIZE_GRID = (3, 50)
CHOSEN_MIN_NODE_SIZE = 3
