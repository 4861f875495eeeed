{{segments}}
