"""Models trained on earlier requests and evaluated on later ones."""
