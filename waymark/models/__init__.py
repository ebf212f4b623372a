"""Models trained on cycles and vacancies. Each model is trained on its full dataset using Spark."""
