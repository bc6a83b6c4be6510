"""Ad purchase prediction: data preparation, model training and selection, and scoring."""
