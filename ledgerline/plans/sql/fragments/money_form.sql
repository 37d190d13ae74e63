'^-?[0-9]+([.][0-9]{1,2})?$'
