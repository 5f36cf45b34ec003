"""The batch layer: loading export files and computing the seven metrics over all of them."""
