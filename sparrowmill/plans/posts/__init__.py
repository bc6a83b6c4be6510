"""Topic analysis of forum posts: TF-IDF weights, post and term similarity, and topic classifiers."""
