"""DataFrame operators.  Each takes a DataFrame and returns a lazy DataFrame;
none triggers a Spark action unless its docstring says so."""
