"""Next-product recommendations: cluster similar outlets and recommend each cluster's most purchased products."""
