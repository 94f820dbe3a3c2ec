"""Settings shared by the built-in queries."""

import datetime

# Small enough for low-traffic ads to fill a window. The jobs themselves default to 300,000.
SHORT_WINDOW_SIZE = 50

# Models are trained on events that arrived before this cutoff and evaluated on the rest.
TRAINING_END = datetime.datetime(2024, 3, 15, tzinfo=datetime.UTC)
