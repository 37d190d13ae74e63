'^-?[0-9]+$'
