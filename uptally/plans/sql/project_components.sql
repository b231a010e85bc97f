SELECT cname FROM component WHERE project = 10070
